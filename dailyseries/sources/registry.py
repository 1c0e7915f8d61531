"""The location registry: names and coordinates as the operator typed them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import decimal_text


def parse_registry(registry: DataFrame, *, fail_on_conflict: bool = True) -> DataFrame:
    """Clean rows ``location_name, latitude, longitude, valid``, one per exact name.

    Coordinates are read as decimals after trimming (plain or exponent form).
    NULL, empty, non-numeric or out-of-range values ([-90, 90] latitude,
    [-180, 180] longitude) give NULL and ``valid = false``.  A name listed
    twice with identical entries counts once; with different coordinates the
    job fails, since no entry can be preferred.

    One shuffle by name with a partial aggregate, so a name repeated many
    times is combined map-side.
    """
    lat, lon = decimal_text("lat"), decimal_text("lon")
    # What an entry says: the number if the text parses, else the trimmed text.
    entry = F.struct(
        F.coalesce(lat.cast("string"), F.trim("lat")).alias("lat"),
        F.coalesce(lon.cast("string"), F.trim("lon")).alias("lon"),
    )
    parsed = registry.select(
        "location_name",
        F.when(lat.between(-90.0, 90.0), lat).alias("latitude"),
        F.when(lon.between(-180.0, 180.0), lon).alias("longitude"),
        entry.alias("_entry"),
    )
    grouped = parsed.groupBy("location_name").agg(
        F.first("latitude", ignorenulls=True).alias("latitude"),
        F.first("longitude", ignorenulls=True).alias("longitude"),
        F.min("_entry").alias("_lo"),
        F.max("_entry").alias("_hi"),
    )
    valid = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    conflict = ~F.col("_lo").eqNullSafe(F.col("_hi"))
    if fail_on_conflict:
        # Folded into an output column so the check cannot be pruned away.
        valid = F.when(conflict, F.raise_error(F.concat(
            F.lit("registry lists location with different coordinates: "),
            F.col("location_name")))).otherwise(valid)
    return grouped.select("location_name", "latitude", "longitude", valid.alias("valid"))


def registry_names(registry: DataFrame) -> DataFrame:
    """The distinct location names of the registry, as exact text."""
    return registry.select("location_name").where(F.col("location_name").isNotNull()).distinct()
