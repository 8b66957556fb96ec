"""Changes made in the admin and owner consoles: subscription plans and salon photos."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.expressions import json_decimal, json_int, json_long, json_truthy, non_empty
from chairside.operators.maintenance import latest_value, new_ids, roles
from chairside.operators.discovery import owner_salon
from chairside.sources import requests as R
from chairside.sources.requests import field, for_route, has_field

PLAN_COLUMNS = ("name", "price", "max_staff", "max_services", "features_json", "is_active")


def plan_values() -> dict[str, Column]:
    """What a request gives for each column of a plan; NULL leaves the column as it is."""
    return {
        "name": field("name"),
        "price": json_decimal(field("price")),
        "max_staff": json_int(field("max_staff")),
        "max_services": json_int(field("max_services")),
        "features_json": F.from_json(field("features_json"), "array<string>"),
        "is_active": F.when(has_field("is_active"), json_truthy(field("is_active"))),
    }


def _refused_renames(plans: DataFrame, renames: DataFrame) -> DataFrame:
    """The seq of each rename to a name that another plan has at that moment.

    Whether a name is free depends on all renames before, so these are read one after another in one task. It holds no
    more than the plans' present names.
    """

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name_of: dict[int, str] = {}
        holder: dict[str, int] = {}
        for batch in batches:
            refused = []
            for seq, plan, name in zip(batch["seq"], batch["plan_id"], batch["name"], strict=True):
                if holder.get(name, plan) != plan:
                    refused.append(seq)
                    continue
                holder.pop(name_of.get(plan), None)
                name_of[plan], holder[name] = name, plan
            yield pd.DataFrame({"seq": refused}, dtype="int64")

    stored = plans.select(F.lit(-1).cast("long").alias("seq"), F.col("id").alias("plan_id"), "name")
    ordered = stored.unionByName(renames).repartition(1).sortWithinPartitions("seq", "plan_id")
    return ordered.mapInPandas(replay, "seq long")


def plan_patches(log: DataFrame, plans: DataFrame, users: DataFrame) -> DataFrame:
    """Every request to change a plan: seq, plan_id, its values as ``new_<column>``, and why it was refused (NULL: it wasn't)."""
    known = plans.select(F.col("id").alias("target_id"), F.col("id").alias("plan_id"))
    asked = for_route(log, R.PLAN_UPDATE).join(roles(users), "actor_id", "left").join(known, "target_id", "left")
    allowed = F.coalesce(F.col("actor_role") == "admin", F.lit(False))
    reason = F.when(~F.col("body_valid"), "invalid_body").when(~allowed, "not_allowed").when(F.col("plan_id").isNull(), "not_found")
    asked = asked.select("seq", "plan_id", reason.alias("reason"), *[v.alias(f"new_{c}") for c, v in plan_values().items()])
    renames = asked.filter(F.col("reason").isNull() & F.col("new_name").isNotNull()).select("seq", "plan_id", F.col("new_name").alias("name"))
    taken = _refused_renames(plans, renames).withColumn("taken", F.lit("name_taken"))
    return asked.join(taken, "seq", "left").withColumn("reason", F.coalesce("reason", "taken")).drop("taken")


def next_plans(patches: DataFrame, plans: DataFrame) -> DataFrame:
    """The whole plan table; each column takes its latest value from an accepted request."""
    accepted = patches.filter(F.col("reason").isNull())
    latest = accepted.groupBy(F.col("plan_id").alias("id")).agg(*[latest_value(F.col(f"new_{c}"), f"set_{c}") for c in PLAN_COLUMNS])
    return plans.join(latest, "id", "left").select("id", *[F.coalesce(f"set_{c}", c).cast(plans.schema[c].dataType).alias(c) for c in PLAN_COLUMNS])


def photo_actions(log: DataFrame, salons: DataFrame) -> DataFrame:
    """Every request to change a salon's photos, for the salon its sender manages, and why it was refused (NULL: it wasn't)."""
    own = owner_salon(salons).select(F.col("owner_id").alias("actor_id"), "salon_id")
    action = field("action")
    reason = (
        F.when(~F.col("body_valid"), "invalid_body")
        .when(F.col("salon_id").isNull(), "no_salon")
        .when((action == "add") & ~non_empty(field("url")), "url_missing")
        .when(~F.coalesce(action.isin("add", "delete", "set_primary"), F.lit(False)), "unknown_action")
    )
    return for_route(log, R.PHOTO_CHANGE).join(own, "actor_id", "left").select(
        "seq", "salon_id", action.alias("action"), json_long(field("photo_id")).alias("photo_id"), field("url").alias("url"),
        field("caption").alias("caption"), json_truthy(field("is_primary")).alias("is_primary"), reason.alias("reason"),
    )


def apply_photo_actions(photos: DataFrame, actions: DataFrame) -> DataFrame:
    """The whole photo table after all accepted ``actions``, as if they had been applied one by one in seq order.

    A photo goes if its salon deletes it once it is there. A salon's last action that names a primary photo, or adds one
    as such, takes the flag from all its others; if the named one isn't there, the salon has no primary photo. Photos
    added later never take a number that was used before.
    """
    actions = actions.filter(F.col("reason").isNull())
    added = new_ids(actions.filter("action = 'add'"), photos).select(
        "id", "salon_id", "url", "caption", "is_primary", F.lit(0).alias("display_order"), F.col("seq").alias("since")
    )
    known = photos.withColumn("since", F.lit(-1).cast("long")).unionByName(added)
    deleted = actions.filter("action = 'delete'").groupBy("salon_id", F.col("photo_id").alias("id")).agg(F.max("seq").alias("deleted"))
    named = actions.filter("action = 'set_primary'").select("salon_id", "seq", F.col("photo_id").alias("id"))
    named = named.unionByName(added.filter("is_primary").select("salon_id", F.col("since").alias("seq"), "id"))
    chosen = named.groupBy("salon_id").agg(F.max(F.struct("seq", "id")).alias("chosen"))
    left = known.join(deleted, ["salon_id", "id"], "left").filter(F.coalesce(F.col("deleted") < F.col("since"), F.lit(True))).join(chosen, "salon_id", "left")
    # a photo added after the last choice is never flagged, or it would be that choice
    primary = F.when(F.col("chosen").isNull(), F.col("is_primary")).otherwise(
        F.coalesce((F.col("chosen.id") == F.col("id")) & (F.col("since") <= F.col("chosen.seq")), F.lit(False))
    )
    return left.withColumn("is_primary", primary).select(*photos.columns)
