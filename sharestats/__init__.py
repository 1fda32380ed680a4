"""sharestats: population-share analytics on Spark.

The library works on fact tables whose rows split a population into
percentage shares (here: people affected by a disease, split into four age
bands and reported per gender).  It profiles and validates those tables,
removes repeated records, fills missing shares from group means, rescales
shares to 100 and computes plain and population-weighted shares, head
counts, rankings, two-group comparisons and yearly trends.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own relational operators, so the same code runs in local mode or on a
cluster.  Only the functions in :mod:`sharestats.sources.sinks` and the
runs in :mod:`sharestats.plans` trigger Spark actions.
"""

from sharestats.functions.columns import BANDS, FOCUS_DISEASES, YEARS

__all__ = ["BANDS", "FOCUS_DISEASES", "YEARS"]
