"""The depletion feed as a stream: validate, quarantine, watermark, upsert.

Loads land as Parquet files in a landing folder, in load order.  A
Structured Streaming query reads the folder with the declared schema and a
``foreachBatch`` sink processes each micro-batch:

* codes are normalised (trimmed; all-digit store codes left-padded to 7
  digits, SKU codes to 6; market upper-cased) and each row is checked;
* bad rows form ``quarantine``, with the first failing check as reason;
* good rows form ``accepted``, the upsert log, and are merged into the current
  table, one row per (market, store, SKU, period_end): greatest load first, then
  greatest quantity, NULL lowest - the same rule as a batch run, so late
  rows are applied, never dropped;
* per load, a summary row (rows, bad, late, repeats) and its greatest
  period_end are written to ``loads``; a load that goes on in a later batch is summed up anew;
* rows behind a 14-day event-time watermark (greatest period_end of all
  earlier loads minus 14 days) form ``late``.

Every output of a micro-batch is written under ``batch=<id>`` with
overwrite, and the stream checkpoint records which files each batch holds,
so a restart after a failure rewrites at most the unfinished batch: nothing
is lost or counted twice.

The current table is kept by period, and a period in a few versions of falling size.  Late rows touch nearly every
period, so a batch writes only its own changes and folds in those earlier versions that are not much larger; what
a batch costs follows from its own rows, not from the table's.  One small commit then names the versions of every
period.  Readers follow the last commit, so they never see half a batch, and resolve its versions by the upsert
rule.  Older versions stay in place for readers that still use them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.columns import left_pad_digits, nan_to_null, trimmed
from shelfcast.operators.interactions import resolve_latest
from shelfcast.session import join_path, nothing_stored
from shelfcast.sources.tables import DEPLETIONS_SCHEMA, check_files, check_parquet, read_depletions

WATERMARK_DAYS = 14
#: A version of a period is folded into new changes unless it holds more than this many times their rows.
FOLD_RATIO = 2
#: Periods that a task writes at once; only rows of further periods have to be sorted first.
OPEN_PERIODS = 32
CURRENT_KEY = ["market", "store", "product", "period_end"]
FEED_COLUMNS = [f.name for f in DEPLETIONS_SCHEMA.fields]
COMMIT_SCHEMA = "period string, version long, size long"


def normalised(df: DataFrame) -> DataFrame:
    """Adds normalised codes ``_store``, ``_sku``, ``_mkt`` and the first failing ``reason``."""
    store = left_pad_digits(trimmed("tdlinx_store_cd"), 7)
    sku = left_pad_digits(trimmed("master_pkg_sku_cd"), 6)
    mkt = F.upper(trimmed("mkt_cd"))
    out = df.withColumns({"_store": store, "_sku": sku, "_mkt": mkt})
    return out.withColumn("reason", failing_check())


def failing_check() -> Column:
    s, k, m, q = F.col("_store"), F.col("_sku"), F.col("_mkt"), F.col("l90_ty_qty")
    return (
        F.when(s.isNull() | ~s.rlike(r"^[0-9]{7}$"), F.lit("store_code"))
        .when(k.isNull() | ~k.rlike(r"^[0-9]{6}$"), F.lit("sku_code"))
        .when(m.isNull() | ~m.rlike(r"^[A-Z]{2}$"), F.lit("market"))
        .when(F.isnan(q), F.lit("quantity_nan"))
    )


def quarantined(df: DataFrame) -> DataFrame:
    """Bad rows: all original columns plus ``reason``."""
    return normalised(df).where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")


def accepted(df: DataFrame) -> DataFrame:
    """Good rows in upsert form: market, store, product, period_end, raw_quantity, load_id."""
    return accepted_view(normalised(df))


def accepted_view(checked: DataFrame) -> DataFrame:
    """``accepted`` for rows that were normalised already."""
    return checked.where(F.col("reason").isNull()).select(
        F.col("_mkt").alias("market"), F.col("_store").alias("store"), F.col("_sku").alias("product"),
        "period_end", nan_to_null("l90_ty_qty").alias("raw_quantity"), "load_id")


def current_from(accepted_rows: DataFrame) -> DataFrame:
    """The upsert resolved: one row per (market, store, product, period_end)."""
    return resolve_latest(accepted_rows, CURRENT_KEY).select(*CURRENT_KEY, "raw_quantity", "load_id")


def load_stats(df: DataFrame) -> DataFrame:
    """Per load: loaded_at, rows, bad, repeats and its greatest period_end; also late, if ``df`` has that flag.

    Rows that have no ``reason`` column yet are checked first.
    """
    checked = df if "reason" in df.columns else normalised(df)
    counts = {"rows": F.count(F.lit(1)), "bad": F.count("reason")}
    if "late" in df.columns:
        counts["late"] = F.count(F.when(F.col("late"), F.lit(1)))
    alike = checked.groupBy(*FEED_COLUMNS).agg(*[c.alias(f"_{name}") for name, c in counts.items()])
    return alike.groupBy("load_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        *[F.sum(f"_{name}").alias(name) for name in counts],
        F.max("period_end").alias("max_period_end"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeats"),
    )


def watermarks(loads: DataFrame) -> DataFrame:
    """Per load: greatest period_end of all earlier loads minus the delay (NULL for the first)."""
    w = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    return loads.select("load_id", F.date_sub(F.max("max_period_end").over(w), WATERMARK_DAYS).alias("watermark"))


def late_rows(df: DataFrame) -> DataFrame:
    """Batch form of the stream's late rows: behind their load's watermark."""
    marks = watermarks(load_stats(df).select("load_id", "max_period_end"))
    return df.join(F.broadcast(marks), "load_id").where(F.col("period_end") < F.col("watermark")).select(
        "load_id", "loaded_at", "mkt_cd", "tdlinx_store_cd", "master_pkg_sku_cd", "period_end", "l90_ty_qty",
        "watermark")


def _read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return None


class FeedSink:
    """``foreachBatch`` handler writing the feed's outputs under ``target``.

    Per micro-batch: the watermarks of the batch's loads follow from the periods of
    all earlier loads, then every row is written once to ``rows`` with its check
    result, watermark and late flag, the good ones are merged into ``current``, and the
    per-load summary goes to ``loads``.  Quarantine, the upsert log and the late rows are views of ``rows``.
    """

    def __init__(self, target: str):
        self.target = target

    def path(self, name: str) -> str:
        return join_path(self.target, name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"batch={batch_id}"
        if "_file" in batch.columns:
            check_files(spark, [r[0] for r in batch.select("_file").distinct().collect()], DEPLETIONS_SCHEMA)
        periods = batch.groupBy("load_id").agg(F.max("period_end").alias("max_period_end")).persist()
        try:
            earlier = _read_or_none(spark, self.path("loads"))
            history = periods
            if earlier is not None:
                earlier = earlier.where(F.col("batch") < batch_id)
                history = history.unionByName(earlier.select("load_id", "max_period_end"))
            # a load may arrive over several batches; it counts once, with its greatest period
            history = history.groupBy("load_id").agg(F.max("max_period_end").alias("max_period_end"))
            marks = watermarks(history).join(periods.select("load_id"), "load_id")
            rows = normalised(batch.select(*FEED_COLUMNS)).join(F.broadcast(marks), "load_id", "left").withColumn(
                "late", F.coalesce(F.col("period_end") < F.col("watermark"), F.lit(False)))
            rows.write.mode("overwrite").parquet(join_path(self.path("rows"), part))
            written = spark.read.parquet(join_path(self.path("rows"), part))
            # both only read the written rows, so the summary fills the cores that the merge leaves idle
            with ThreadPoolExecutor(1) as pool:
                summary = pool.submit(self._sum_up, written, earlier, periods, batch_id)
                self._merge(accepted_view(written), batch_id)
                summary.result()
        finally:
            periods.unpersist()

    def _sum_up(self, written: DataFrame, earlier: DataFrame | None, periods: DataFrame, batch_id: int) -> None:
        """Write the summary of the batch's loads, with the rows that ``earlier`` batches hold of them."""
        if earlier is not None:
            continued = [r[0] for r in earlier.join(periods, "load_id", "left_semi").select("load_id").distinct().collect()]
            if continued:
                before = written.sparkSession.read.parquet(self.path("rows")).where((F.col("batch") < batch_id) & F.col("load_id").isin(continued))
                written = written.unionByName(before.drop("batch"))
        load_stats(written).write.mode("overwrite").parquet(join_path(self.path("loads"), f"batch={batch_id}"))

    def _merge(self, good: DataFrame, batch_id: int) -> None:
        """Write and commit the changes in ``good``, with the smaller versions of their periods folded in."""
        spark, period = good.sparkSession, F.coalesce(F.col("period_end").cast("string"), F.lit("none"))
        versions = current_versions(spark, self.target, before=batch_id)
        folded: dict[str, dict[int, int]] = {}
        for name, size in good.groupBy(period).count().collect():
            kept = versions.get(name, {})
            folded[name] = {}
            for version in sorted(kept, reverse=True):
                if kept[version] > FOLD_RATIO * size:
                    break
                size += kept[version]
                folded[name][version] = kept.pop(version)
            versions[name] = {**kept, batch_id: size}
        rows = good.unionByName(_stored(spark, self.target, folded)) if any(folded.values()) else good
        # a stream's batches have a session of their own, so this setting ends with the stream
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_PERIODS)
        current_from(rows).withColumn("period", period).write.mode("overwrite").partitionBy("period").parquet(
            join_path(self.path("current"), f"batch={batch_id}"))
        commit = [(name, version, size) for name, kept in versions.items() for version, size in kept.items()]
        spark.createDataFrame(commit, COMMIT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            join_path(self.path("commits"), f"batch={batch_id}"))


def current_versions(spark: SparkSession, target: str, before: int | None = None) -> dict[str, dict[int, int]]:
    """Per period the batches that wrote its versions, each with its most rows, by the last commit (``before`` a batch)."""
    commits = _read_or_none(spark, join_path(target, "commits"), f"{COMMIT_SCHEMA}, batch long")
    if commits is None:
        return {}
    if before is not None:
        commits = commits.where(F.col("batch") < before)
    last = commits.agg(F.max("batch")).first()[0]
    out: dict[str, dict[int, int]] = {}
    if last is not None:
        for r in commits.where(F.col("batch") == last).collect():
            out.setdefault(r["period"], {})[r["version"]] = r["size"] or 0
    return out


def _stored(spark: SparkSession, target: str, versions: dict[str, dict[int, int]]) -> DataFrame:
    paths = [join_path(target, "current", f"batch={v}", f"period={p}") for p, kept in versions.items() for v in kept]
    return spark.read.parquet(*paths).select(*CURRENT_KEY, "raw_quantity", "load_id")


def _read_versions(spark: SparkSession, target: str, versions: dict[str, dict[int, int]]) -> DataFrame:
    """The rows that count among ``versions``."""
    return current_from(_stored(spark, target, versions))


def start_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str | None = None,
                 files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the feed stream from ``landing`` into ``target``; returns the running query."""
    check_parquet(spark, landing, DEPLETIONS_SCHEMA)
    reader = spark.readStream.schema(DEPLETIONS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing).select("*", F.col("_metadata.file_path").alias("_file"))
    writer = stream.writeStream.foreachBatch(FeedSink(target)).option(
        "checkpointLocation", checkpoint or join_path(target, "_stream"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_ingest(spark: SparkSession, landing: str, target: str, files_per_batch: int | None = None) -> None:
    """Process everything in ``landing`` that the checkpoint has not seen yet, then stop."""
    query = start_ingest(spark, landing, target, files_per_batch=files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_output(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A feed output: 'quarantine', 'accepted' (the upsert log), 'late' or 'loads'."""
    if name == "loads":
        stored = spark.read.parquet(join_path(target, "loads"))
        columns = [c for c in stored.columns if c not in ("load_id", "batch")]
        last = stored.groupBy("load_id").agg(F.max_by(F.struct(*columns), "batch").alias("last"))
        return last.select("load_id", "last.*")
    rows = spark.read.parquet(join_path(target, "rows"))
    if name == "quarantine":
        return rows.where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")
    if name == "accepted":
        return accepted_view(rows)
    if name == "late":
        return rows.where("late").select(
            "load_id", "loaded_at", "mkt_cd", "tdlinx_store_cd", "master_pkg_sku_cd", "period_end",
            "l90_ty_qty", "watermark")
    raise ValueError(f"unknown feed output {name!r}")


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The current table as of the last committed batch."""
    versions = current_versions(spark, target)
    if not versions:
        return current_from(accepted(spark.createDataFrame([], DEPLETIONS_SCHEMA)))
    return _read_versions(spark, target, versions)


# ---------------------------------------------------------------- batch forms over a tables folder


def batch_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table a complete stream run ends with, computed as one batch job."""
    return current_from(accepted(read_depletions(spark, tables_dir)))
