"""Enrichment: loudness band, time-of-day band and nearby places of a reading.

* Loudness bands are usually a handful of rows; they are then read once and
  compiled into one ``CASE WHEN`` expression, so classifying needs no join at
  all. More than ``MAX_BANDS`` of them are joined by whole decibel instead.
* Time-of-day bands are expanded with Spark into an hour table of at most 24
  rows and joined by broadcast on the UTC hour.
* Places are joined through a grid: each place is copied into the 3 x 3 cells
  around its own, the copies are grouped into one sorted candidate array per
  cell, and each reading looks up its own cell and keeps the candidates inside
  its box. This is an equi-join (never a nested loop); the candidate table is
  broadcast only after its size has been measured, otherwise it is a shuffled
  join on the cell, where adaptive execution splits a hot reading cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundfield.functions.calendar import utc_hour
from soundfield.functions.geo import grid_cell
from soundfield.schemas import DEFAULT_NOISE_LEVEL, DEFAULT_TIME_OF_DAY, POI_ARRAY, UNKNOWN_PLACE

#: Most band rows that are compiled into an expression.
MAX_BANDS = 256
#: Levels beyond these share the bucket at the end.
_LOWEST_DB, _HIGHEST_DB = -200, 400
#: Largest candidate table, in estimated bytes, that is broadcast.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
#: Cells are this much wider than the search half-width so that floating-point
#: division can never put two points closer than the half-width two cells apart.
_CELL_MARGIN = 1.0 + 1e-9


def noise_level_expr(bands: list, db: Column, default: str = DEFAULT_NOISE_LEVEL) -> Column:
    """Label of the band row with ``lo <= db <= hi``, the larger ``band_id`` winning on
    shared endpoints, else ``default`` (which also catches negative levels)."""
    expr = None
    for row in sorted(bands, key=lambda r: r["band_id"], reverse=True):
        if row["lo"] is None or row["hi"] is None:
            continue
        cond = (db >= F.lit(row["lo"])) & (db <= F.lit(row["hi"]))
        expr = F.when(cond, F.lit(row["label"])) if expr is None else expr.when(cond, F.lit(row["label"]))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def _decibel(level: Column) -> Column:
    """The bucket of a level: its whole decibel, within bounds."""
    return F.floor(F.greatest(F.lit(_LOWEST_DB), F.least(F.lit(_HIGHEST_DB), level))).cast("int")


def _classify_by_join(df: DataFrame, bands: DataFrame, default: str, db_col: str) -> DataFrame:
    """The same labels from a band table of any size, grouped by the decibels that each band covers."""
    buckets = (bands.where(F.col("lo") <= F.col("hi"))
               .select(F.explode(F.sequence(_decibel(F.col("lo")), _decibel(F.col("hi")))).alias("_decibel"),
                       F.struct("band_id", "lo", "hi", "label").alias("band"))
               .groupBy("_decibel").agg(F.collect_list("band").alias("_bands")))
    db = F.col(db_col)
    holding = F.filter("_bands", lambda b: (db >= b["lo"]) & (db <= b["hi"]))
    return (df.withColumn("_decibel", _decibel(db)).join(buckets, "_decibel", "left")
            .withColumn("noise_level", F.coalesce(F.array_max(holding)["label"], F.lit(default)))
            .drop("_decibel", "_bands"))


def classify_noise(df: DataFrame, bands: DataFrame, default: str = DEFAULT_NOISE_LEVEL,
                   db_col: str = "db") -> DataFrame:
    """Add ``noise_level`` from the loudness band of ``db``."""
    few = bands.select("band_id", "lo", "hi", "label").limit(MAX_BANDS + 1).collect()
    if len(few) > MAX_BANDS:
        return _classify_by_join(df, bands, default, db_col)
    return df.withColumn("noise_level", noise_level_expr(few, F.col(db_col), default))


def hour_table(periods: DataFrame, wrap: bool = True) -> DataFrame:
    """The label of each hour 0-23 (hours no band holds are absent).

    ``wrap=True``: half-open ``[lo, hi)``; a band with ``lo > hi`` holds
    ``hour >= lo or hour < hi``; equal bounds hold nothing.
    ``wrap=False``: the closed rule ``lo <= hour <= hi``, under which a band that
    wraps midnight never matches. The larger ``band_id`` wins on overlaps.
    """
    hours = periods.select("band_id", "lo", "hi", "label",
                           F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    h, lo, hi = F.col("hour"), F.col("lo"), F.col("hi")
    if wrap:
        holds = (((lo < hi) & (h >= lo) & (h < hi)) |
                 ((lo > hi) & ((h >= lo) | (h < hi))))
    else:
        holds = (h >= lo) & (h <= hi)
    return (hours.filter(holds).groupBy("hour")
            .agg(F.max_by("label", "band_id").alias("time_of_day")))


def classify_time_of_day(df: DataFrame, periods: DataFrame, wrap: bool = True,
                         default: str = DEFAULT_TIME_OF_DAY, ts_col: str = "ts") -> DataFrame:
    """Add ``hour`` (UTC) and ``time_of_day``; hours no band holds get ``default``.
    The hour table has at most 24 rows by construction, so it is broadcast."""
    table = hour_table(periods, wrap).withColumnRenamed("hour", "_hour")
    with_hour = df.withColumn("hour", utc_hour(F.col(ts_col)))
    joined = with_hour.join(F.broadcast(table), with_hour["hour"] == table["_hour"], "left")
    return (joined.drop("_hour")
            .withColumn("time_of_day", F.coalesce(F.col("time_of_day"), F.lit(default))))


def unknown_place() -> Column:
    """The one-element place list given to readings with no place nearby."""
    pid, plat, plon, pname = UNKNOWN_PLACE
    return F.array(F.struct(F.lit(pid).cast("bigint").alias("id"), F.lit(plat).alias("lat"),
                            F.lit(plon).alias("lon"), F.lit(pname).alias("name")))


def place_cells(pois: DataFrame, half_width: float) -> DataFrame:
    """Candidate places per grid cell: each place copied into its own cell and
    the eight around it, grouped into one array sorted by place id."""
    width = half_width * _CELL_MARGIN
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    return (pois
            .select(grid_cell(F.col("poi_lat"), width).alias("cy"),
                    grid_cell(F.col("poi_lon"), width).alias("cx"),
                    F.struct(F.col("poi_id").alias("id"), F.col("poi_lat").alias("lat"),
                             F.col("poi_lon").alias("lon"), F.col("poi_name").alias("name")).alias("poi"))
            .select("cy", "cx", "poi", F.explode(offsets).alias("dy"))
            .select("cy", "cx", "poi", "dy", F.explode(offsets).alias("dx"))
            .select((F.col("cy") + F.col("dy")).alias("cell_lat"),
                    (F.col("cx") + F.col("dx")).alias("cell_lon"), "poi")
            .groupBy("cell_lat", "cell_lon")
            .agg(F.array_sort(F.collect_list("poi")).cast(POI_ARRAY).alias("candidates")))


def estimated_cell_bytes(pois: DataFrame) -> int:
    """Upper estimate of the candidate table's size: nine copies of every place."""
    row = pois.agg(F.count(F.lit(1)).alias("n"),
                   F.coalesce(F.sum(F.length("poi_name")), F.lit(0)).alias("chars")).first()
    return 9 * (64 * int(row["n"]) + 4 * int(row["chars"]))


def nearby_pois(df: DataFrame, pois: DataFrame, half_width: float = 0.01,
                broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Add ``pois``: every place with ``|lat - poi_lat| < half_width`` and
    ``|lon - poi_lon| < half_width`` (both strict), sorted by id, or the single
    UNKNOWN place when there is none. No wrap at the antimeridian."""
    cells = place_cells(pois, half_width)
    if estimated_cell_bytes(pois) <= broadcast_bytes:
        cells = F.broadcast(cells)
    width = half_width * _CELL_MARGIN
    keyed = (df.withColumn("_cell_lat", grid_cell(F.col("lat"), width))
             .withColumn("_cell_lon", grid_cell(F.col("lon"), width)))
    joined = keyed.join(cells, (keyed["_cell_lat"] == cells["cell_lat"]) &
                        (keyed["_cell_lon"] == cells["cell_lon"]), "left")
    lat, lon = F.col("lat"), F.col("lon")
    near = F.filter("candidates", lambda p: (F.abs(lat - p["lat"]) < half_width) &
                    (F.abs(lon - p["lon"]) < half_width))
    return (joined
            .withColumn("pois", F.when(F.size(F.coalesce(near, F.array())) > 0, near)
                        .otherwise(unknown_place()))
            .drop("_cell_lat", "_cell_lon", "cell_lat", "cell_lon", "candidates"))


def enrich(readings: DataFrame, pois: DataFrame, noise_bands: DataFrame,
           day_periods: DataFrame, half_width: float = 0.01, wrap: bool = True) -> DataFrame:
    """Loudness band, time-of-day band and nearby places; one row out per row in."""
    return (readings
            .transform(lambda d: classify_noise(d, noise_bands))
            .transform(lambda d: classify_time_of_day(d, day_periods, wrap=wrap))
            .transform(lambda d: nearby_pois(d, pois, half_width)))


def renew_stale(enriched: DataFrame, pois: DataFrame, noise_bands: DataFrame, day_periods: DataFrame) -> DataFrame:
    """The enriched readings whose labels or places no longer follow from the
    lookup tables, with those that do. Places are compared by id and name, in any
    order; readings without position, level or time are left out."""
    labels = ["noise_level", "time_of_day", "pois"]
    kept = enriched.dropna(subset=["lat", "lon", "db", "ts"]).withColumnsRenamed({c: f"_old_{c}" for c in labels})

    def named(places: str) -> Column:
        return F.array_sort(F.array_distinct(F.transform(places, lambda p: F.struct(p["id"].alias("id"), p["name"].alias("name")))))

    current = (F.col("noise_level").eqNullSafe(F.col("_old_noise_level")) & F.col("time_of_day").eqNullSafe(F.col("_old_time_of_day")) &
               named("pois").eqNullSafe(named("_old_pois")))
    return enrich(kept, pois, noise_bands, day_periods).filter(~current).select(*enriched.columns)
