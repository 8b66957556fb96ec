"""chairside: Spark jobs for an appointment marketplace.

Vendors (salons) sell timed services performed by their staff. The package
answers the marketplace's questions for every vendor, customer and request
at once: discovery and search, slot availability, booking admission with
pricing and coupons, revenue and utilisation reports, and bulk maintenance
of the operational tables with an audit trail.

Every operator is a plain function from DataFrames to DataFrames, so the
plans stay declarative and Catalyst chooses joins, exchanges and pushdown.
"""

from chairside.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
