"""Small made-up documents, odd rows included, and plain-Python words."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text: str | None) -> bytes:
    return re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", lower(text))


def made_up_texts(n: int, seed: int = 1) -> list[str | None]:
    draw = random.Random(seed)
    vocabulary = ["der", "the", "Ünder", "naïve", "of", "END", "a,", "b.", "x" * 40] + [f"w{k}" for k in range(400)]
    passage = " ".join(f"p{k}" for k in range(30))
    out: list[str | None] = []
    for k in range(n):
        lines = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 25))) + draw.choice([".", "!", ""]) for _ in range(draw.randint(1, 8))]
        if k % 5 == 0:
            lines.insert(draw.randint(0, len(lines)), "  Shared LINE here. \t")
        if k % 7 == 0:
            lines.append(passage)
        text = "\n".join(lines)
        if k % 4 == 3 and out[-1]:
            parts = out[-1].split(" ")
            parts[draw.randrange(len(parts))] = draw.choice(vocabulary)
            text = " ".join(parts)
        out.append(text)
    odd = [None, "", " \n\t ", "one", "one two three", "one two three", "\n\n", "\x00 nul\x0bbyte", "word " * 30_000, out[0], out[0]]
    return out + odd


def rows(n: int = 120) -> list[tuple]:
    texts = made_up_texts(n)
    return [(k, t, "en", [None, "a", "b", "B", "ä"][min(k % 7, 4)], len(t or "")) for k, t in enumerate(texts)]
