"""The stored tables and one load batch into them.

Layout under a root folder on shared storage::

    orders/batch_id=N/year_month=YYYY_MM/   orders of batch N, by the month of their file name
    order_line_item_mapping/batch_id=N/     line items first stored by batch N
    user_staging/                           this load's known users (replaced by every load)
    user_stats/batch_id=N/                  summary rows of the users batch N changed
    user_stats_full/batch_id=N/             a whole summary after batch N, written by compaction
    rejected/batch_id=N/                    why batch N was not loaded
    _batches/batch_id=N/                    the batch's counted orders, written once to cut lineage

The tables of an earlier loader (stored orders, line items and user summary)
act as the state before the first batch.

Batch ``N`` writes only folders named ``batch_id=N`` (plus the staging table)
and reads only batches below ``N``. A retry after a crash therefore rewrites
the same folders from the same inputs and can never count its own output: the
load is idempotent. Only folders with a ``_SUCCESS`` marker are read. This
assumes one writer per root, as a daily job has.

The user summary is merged on read: the summary after batch ``N`` is, per
user, the row of the newest batch up to ``N`` over the last full snapshot (or
the earlier loader's summary). A load therefore reads only the previous rows
of the users it touches and writes only those users, instead of rewriting
every user ever seen; ``compact`` folds the changes into a new full snapshot.
When an earlier batch changes, the full snapshots that counted it are marked
and no longer read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from tillroll.functions import orders as fx
from tillroll.operators import cleaning, users

ORDER_COLUMNS = (
    "order_id", "user_id", "email", "number", "order_number", "checkout_id",
    *fx.MONEY_FIELDS, "confirmed", *fx.TIME_FIELDS, "note", "line_item_total", "year_month",
)
LINE_COLUMNS = ("line_item_id", "order_id", "variant_id", "product_id", "quantity", "price", "title", "sku")

ORDER_SCHEMA = (
    "order_id bigint, user_id bigint, email string, number bigint, order_number bigint, checkout_id bigint, "
    "total_price decimal(18,2), subtotal_price decimal(18,2), total_tax decimal(18,2), "
    "total_discounts decimal(18,2), total_line_items_price decimal(18,2), confirmed boolean, "
    "created_at timestamp, processed_at timestamp, updated_at timestamp, closed_at timestamp, "
    "cancelled_at timestamp, note string, line_item_total bigint, year_month string"
)
LINE_SCHEMA = (
    "line_item_id bigint, order_id bigint, variant_id bigint, product_id bigint, quantity bigint, "
    "price decimal(18,2), title string, sku string"
)
SUMMARY_SCHEMA = (
    "user_id bigint, customer_locale string, buyer_accepts_marketing boolean, contact_email string, phone string, "
    "total_orders bigint, total_spend decimal(18,2), min_processed_at timestamp, max_processed_at timestamp, "
    "total_days bigint"
)

# Feed columns a counted order carries into the load.
LOAD_COLUMNS = (
    "batch_id", "entry_idx", "order_pos", "file_name", "user_id", "email", "number", "order_number", "checkout_id",
    *fx.MONEY_FIELDS, "confirmed", *fx.TIME_FIELDS, *fx.USER_ATTRS, "note", "line_items",
)


def order_rows(counted: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Stored order rows of typed counted orders: money as decimals, times in UTC, the line count."""
    return counted.select(
        *carry,
        "order_id", "user_id", "email", "number", "order_number", "checkout_id",
        *[fx.to_money(c).alias(c) for c in fx.MONEY_FIELDS],
        "confirmed",
        *[fx.to_utc(c).alias(c) for c in fx.TIME_FIELDS],
        "note",
        F.size("line_items").cast("bigint").alias("line_item_total"),
        "year_month",
    )


def line_rows(counted: DataFrame) -> DataFrame:
    """One row per line of the counted orders, with its order id and arrival position."""
    return counted.select(
        "order_id", "batch_id", "entry_idx", "order_pos", F.posexplode("line_items").alias("item_pos", "li")
    ).select(
        F.col("li.id").alias("line_item_id"),
        "order_id",
        F.col("li.variant_id").alias("variant_id"),
        F.col("li.product_id").alias("product_id"),
        F.col("li.quantity").alias("quantity"),
        fx.to_money(F.col("li.price")).alias("price"),
        F.col("li.title").alias("title"),
        F.col("li.sku").alias("sku"),
        "batch_id", "entry_idx", "order_pos", "item_pos",
    )


def first_line_per_id(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per line id: earliest file, last order position, last line position."""
    key = F.struct(F.col("batch_id"), F.col("entry_idx"), -F.col("order_pos"), -F.col("item_pos"))
    payload = F.struct(*[F.col(c) for c in (*LINE_COLUMNS[1:], *carry)])
    return (
        lines.where(F.col("line_item_id").isNotNull())
        .groupBy("line_item_id")
        .agg(F.min_by(payload, key).alias("r"))
        .select("line_item_id", "r.*")
    )


@dataclass
class LoadReport:
    """Rows one load wrote per table and users it updated; taken from the writes themselves."""

    batch_id: int
    accepted: bool
    reason: str | None = None
    counts: dict[str, int] = field(default_factory=dict)


class Warehouse:
    """Stored orders, line items and user summaries under ``root``, seeded by an earlier loader's tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_orders: DataFrame | None = None,
        seed_lines: DataFrame | None = None,
        seed_summary: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_orders = seed_orders
        self.seed_lines = seed_lines
        self.seed_summary = seed_summary

    # --- paths and reads --------------------------------------------------------

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _batches(self, table: str) -> list[int]:
        """Batch numbers of a table that finished writing (a ``_SUCCESS`` marker) and still hold, ascending."""
        return batch_folders(self.spark, self.path(table), has=_DONE, lacks=_OUTDATED)

    def outdate(self, first: int) -> None:
        """Stop using whole summaries written after batch ``first`` or a later one.

        Call it before one of these batches changes. Reads then go back to an
        earlier summary and the changes of every batch since.
        """
        for b in self._batches("user_stats_full"):
            if b >= first:
                _mark(self.spark, self.path("user_stats_full", f"batch_id={b}"), _OUTDATED)

    def clear(self, batches: set[int]) -> None:
        """Empty what an earlier load of these batches stored, so that a changed batch leaves nothing behind."""
        schemas = {"orders": ORDER_SCHEMA, "order_line_item_mapping": LINE_SCHEMA, "user_stats": SUMMARY_SCHEMA}
        for table, schema in schemas.items():
            for b in batches.intersection(self._batches(table)):
                empty = self.spark.createDataFrame([], schema).write.mode("overwrite")
                empty = empty.partitionBy("year_month") if table == "orders" else empty
                empty.parquet(self.path(table, f"batch_id={b}"))

    def _read_batches(self, table: str, schema: str, below: int | None) -> DataFrame:
        done = [b for b in self._batches(table) if below is None or b < below]
        if not done:
            return self.spark.createDataFrame([], schema)
        paths = [self.path(table, f"batch_id={b}") for b in done]
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*paths).select(
            *StructType.fromDDL(schema).fieldNames()
        )

    def orders(self, below: int | None = None) -> DataFrame:
        """Stored orders (seed plus finished batches below ``below``)."""
        own = self._read_batches("orders", ORDER_SCHEMA, below)
        if self.seed_orders is None:
            return own
        return self.seed_orders.select(*own.columns).unionByName(own)

    def order_ids(self, below: int | None = None) -> DataFrame:
        return self.orders(below).select("order_id")

    def line_ids(self, below: int | None = None) -> DataFrame:
        own = self._read_batches("order_line_item_mapping", LINE_SCHEMA, below).select("line_item_id")
        if self.seed_lines is None:
            return own
        return self.seed_lines.select("line_item_id").unionByName(own)

    def lines(self, below: int | None = None) -> DataFrame:
        own = self._read_batches("order_line_item_mapping", LINE_SCHEMA, below)
        if self.seed_lines is None:
            return own
        return self.seed_lines.select(*own.columns).unionByName(own)

    def _seed_summary(self) -> DataFrame:
        empty = self.spark.createDataFrame([], SUMMARY_SCHEMA)
        if self.seed_summary is None:
            return empty
        # The earlier loader's summary, with the load's refresh applied to every row:
        # missing totals count as zero and day spans are recomputed from the bounds.
        return users.refresh_summary(self.seed_summary.select(*empty.columns))

    def _summary_parts(self, below: int | None) -> tuple[DataFrame, bool]:
        """The newest full snapshot below ``below`` (or the seed) and every later change, tagged with
        its batch; and whether there are any changes (without them the base is the summary)."""
        full = [b for b in self._batches("user_stats_full") if below is None or b < below]
        base_batch = full[-1] if full else -1
        if full:
            base = self.spark.read.schema(SUMMARY_SCHEMA).parquet(self.path("user_stats_full", f"batch_id={base_batch}"))
        else:
            base = self._seed_summary()
        parts = base.withColumn("_v", F.lit(base_batch).cast("bigint"))
        changed = [b for b in self._batches("user_stats") if base_batch < b and (below is None or b < below)]
        if changed:
            paths = [self.path("user_stats", f"batch_id={b}") for b in changed]
            deltas = (
                self.spark.read.schema(f"{SUMMARY_SCHEMA}, batch_id bigint")
                .option("basePath", self.path("user_stats"))
                .parquet(*paths)
                .withColumnRenamed("batch_id", "_v")
            )
            parts = parts.unionByName(deltas)
        return parts, bool(changed)

    @staticmethod
    def _newest_per_user(parts: DataFrame) -> DataFrame:
        cols = [c for c in parts.columns if c not in ("user_id", "_v")]
        return (
            parts.groupBy("user_id")
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("_v")).alias("r"))
            .select("user_id", *[F.col(f"r.{c}").alias(c) for c in cols])
        )

    def summary(self, below: int | None = None) -> DataFrame:
        """The user summary after every finished batch below ``below``: each user's newest row."""
        parts, changed = self._summary_parts(below)
        if not changed:
            return parts.drop("_v")
        return self._newest_per_user(parts)

    def summary_of(self, user_ids: DataFrame, below: int | None = None) -> DataFrame:
        """The summary rows of the given users only (null matching null).

        The stored rows are first cut to these users with a semi join, so a load
        that touches few users reads the summary without shuffling all of it.
        """
        ids = user_ids.select(F.col("user_id").alias("_uid")).distinct()
        parts, changed = self._summary_parts(below)
        touched = parts.join(ids, parts.user_id.eqNullSafe(ids._uid), "left_semi")
        return self._newest_per_user(touched) if changed else touched.drop("_v")

    def compact(self, batch_id: int) -> None:
        """Write the whole summary after ``batch_id`` as a new base; later reads start from it."""
        if batch_id in self._batches("user_stats_full"):
            return
        self.summary(below=batch_id + 1).write.mode("overwrite").parquet(self.path("user_stats_full", f"batch_id={batch_id}"))

    def staging(self) -> DataFrame:
        return self.spark.read.schema(SUMMARY_SCHEMA).parquet(self.path("user_staging"))

    # --- one load batch ---------------------------------------------------------

    def load_batch(self, batch: DataFrame, batch_id: int, reject_invalid: bool = True) -> LoadReport:
        """Load one batch of feed records.

        With ``reject_invalid`` a batch holding any invalid record writes nothing
        but its rejection; otherwise invalid records are skipped one by one.
        """
        self.outdate(batch_id)
        # The batch's counted orders go to a work folder first; every later step reads
        # that, so the scan, validation and de-duplication run once and lineage stops
        # there. Invalid records are counted while it is written (an observed metric),
        # and a batch holding any is rejected before anything reaches the stored tables.
        checked = Observation(f"validity_{batch_id}")
        observed = batch.observe(checked, F.count_if(~fx.is_valid_order()).alias("n_invalid"))
        counted = cleaning.counted_orders(observed, LOAD_COLUMNS, self.order_ids(below=batch_id))
        work = self.path("_batches", f"batch_id={batch_id}")
        counted.write.mode("overwrite").parquet(work)
        n_invalid = int(checked.get["n_invalid"] or 0)
        if reject_invalid and n_invalid:
            reason = f"{n_invalid} invalid records"
            self.spark.createDataFrame([(batch_id, reason)], "batch_id bigint, reason string").write.mode(
                "overwrite"
            ).parquet(self.path("rejected", f"batch_id={batch_id}"))
            return LoadReport(batch_id, False, reason)
        counted = self.spark.read.parquet(work)

        counts: dict[str, int] = {}

        obs_orders = Observation(f"orders_{batch_id}")
        order_rows(counted).observe(obs_orders, F.count(F.lit(1)).alias("n")).write.mode("overwrite").partitionBy(
            "year_month"
        ).parquet(self.path("orders", f"batch_id={batch_id}"))
        counts["orders"] = int(obs_orders.get["n"])

        fresh_lines = cleaning.drop_known(first_line_per_id(line_rows(counted)), "line_item_id", self.line_ids(below=batch_id))
        obs_lines = Observation(f"lines_{batch_id}")
        fresh_lines.select(*LINE_COLUMNS).observe(obs_lines, F.count(F.lit(1)).alias("n")).write.mode(
            "overwrite"
        ).parquet(self.path("order_line_item_mapping", f"batch_id={batch_id}"))
        counts["order_line_item_mapping"] = int(obs_lines.get["n"])

        # This batch's per-user aggregates and the previous rows of the same users are
        # small (one row per touched user) and read twice, so they are kept for the batch.
        staged = users.summarise(counted).persist()
        before = self.summary_of(staged, below=batch_id).persist()
        try:
            obs_staging = Observation(f"staging_{batch_id}")
            users.existing_users_semi_join(staged, before).observe(
                obs_staging, F.count(F.lit(1)).alias("n")
            ).write.mode("overwrite").parquet(self.path("user_staging"))
            counts["user_staging"] = int(obs_staging.get["n"])

            obs_stats = Observation(f"stats_{batch_id}")
            merged = users.user_stats_upsert(before, staged, keep_origin=True)
            merged.observe(
                obs_stats,
                F.count_if(~F.col("stored_row")).alias("inserted"),
                F.count_if(F.col("stored_row") & F.col("staged_row")).alias("updated"),
            ).drop("stored_row", "staged_row").write.mode("overwrite").parquet(self.path("user_stats", f"batch_id={batch_id}"))
            m = obs_stats.get
            counts["user_stats_inserted"] = int(m["inserted"])
            counts["user_stats_updated"] = int(m["updated"])
        finally:
            staged.unpersist()
            before.unpersist()
        return LoadReport(batch_id, True, None, counts)


#: Empty files that tell readers a batch folder is complete, or no longer holds.
_DONE, _OUTDATED = "_SUCCESS", "_OUTDATED"


def _mark(spark: SparkSession, folder: str, marker: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, marker)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def batch_folders(spark: SparkSession, base: str, has: str | None = None, lacks: str | None = None) -> list[int]:
    """Numbers of the folders ``batch_id=N`` under ``base``, ascending; only those with one marker and without another."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = [status.getPath() for status in fs.listStatus(root) if status.getPath().getName().startswith("batch_id=")]
    found = [p for p in found if (not has or fs.exists(path(p, has))) and not (lacks and fs.exists(path(p, lacks)))]
    return sorted(int(p.getName().split("=", 1)[1]) for p in found)


def load_batches(store: Warehouse, feed: DataFrame) -> list[int]:
    """Load every batch of ``feed`` in one set of jobs; the tables equal loading them one by one.

    For catching up on many batches (first loads, backfills). Batches are
    validated in one aggregate (a batch with any invalid record is rejected
    whole), orders are de-duplicated across all accepted batches at once (the
    earliest file wins, as it would batch by batch), and each table is written
    in one job partitioned by ``batch_id``. The summary rows each batch leaves
    are a running merge per user over the batches in order, which equals
    merging batch by batch because the merge is associative; the window holds
    at most one row per user and batch, so even the busiest account stays
    small. Rerunning rewrites the same batch folders. Returns the accepted ids.
    """
    spark = store.spark
    checks = feed.groupBy("batch_id").agg(F.count_if(~fx.is_valid_order()).alias("n_invalid")).collect()
    if not checks:
        return []
    store.outdate(min(r.batch_id for r in checks))
    accepted = sorted(r.batch_id for r in checks if r.n_invalid == 0)
    dynamic = {"partitionOverwriteMode": "dynamic"}
    rejected = [(r.batch_id, f"{r.n_invalid} invalid records") for r in checks if r.n_invalid]
    if rejected:
        reasons = spark.createDataFrame(rejected, "batch_id bigint, reason string")
        reasons.write.mode("overwrite").options(**dynamic).partitionBy("batch_id").parquet(store.path("rejected"))
        store.clear({b for b, _ in rejected})
    if not accepted:
        return []
    first, last = accepted[0], accepted[-1]

    # Counted orders of all accepted batches, written once as the work table. A batch
    # that only repeats known orders leaves no folder there, so it is read by its root.
    work = store.path("_batches")
    known = store.order_ids(below=first)
    counted = cleaning.counted_orders(feed.where(F.col("batch_id").isin(accepted)), LOAD_COLUMNS, known)
    schema = counted.schema
    store.clear(set(accepted))
    counted.hint("rebalance", "batch_id").write.mode("overwrite").partitionBy("batch_id").parquet(work)
    counted = spark.read.schema(schema).parquet(work)

    order_rows(counted, ("batch_id",)).hint("rebalance", "batch_id", "year_month").write.mode("overwrite").options(**dynamic).partitionBy(
        "batch_id", "year_month"
    ).parquet(store.path("orders"))

    fresh = cleaning.drop_known(
        first_line_per_id(line_rows(counted), ("batch_id",)), "line_item_id", store.line_ids(below=first)
    )
    fresh.select(*LINE_COLUMNS, "batch_id").hint("rebalance", "batch_id").write.mode("overwrite").options(**dynamic).partitionBy("batch_id").parquet(
        store.path("order_line_item_mapping")
    )

    # Per user and batch, then a running merge over each user's batches in order.
    attrs = F.struct(*[F.col(c) for c in fx.USER_ATTRS])
    per_batch = counted.groupBy("user_id", "batch_id").agg(
        F.min_by(attrs, users.latest_first()).alias("a"),
        F.count("*").alias("n"),
        F.sum("price").cast(fx.MONEY).alias("spend"),
        F.min("processed_utc").alias("lo"),
        F.max("processed_utc").alias("hi"),
    )
    w = Window.partitionBy("user_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.min_by("a", F.struct((-F.unix_micros("hi")).alias("t"), F.col("batch_id"))).over(w)
    running = per_batch.select(
        "user_id",
        "batch_id",
        latest.alias("a"),
        F.sum("n").over(w).cast("bigint").alias("total_orders"),
        F.sum("spend").over(w).cast(fx.MONEY).alias("total_spend"),
        F.min("lo").over(w).alias("min_processed_at"),
        F.max("hi").over(w).alias("max_processed_at"),
    ).select(
        "user_id", "batch_id", *[F.col(f"a.{c}").alias(c) for c in fx.USER_ATTRS],
        "total_orders", "total_spend", "min_processed_at", "max_processed_at",
        fx.day_span("min_processed_at", "max_processed_at").alias("total_days"),
    )
    before = store.summary_of(per_batch.select("user_id"), below=first)
    deltas = users.user_stats_upsert(before, running, carry=("batch_id",))
    deltas.hint("rebalance", "batch_id").write.mode("overwrite").options(**dynamic).partitionBy("batch_id").parquet(store.path("user_stats"))

    # Staging, as the last batch leaves it: its users that were known before it.
    last_users = per_batch.where(F.col("batch_id") == last).select(
        "user_id", *[F.col(f"a.{c}").alias(c) for c in fx.USER_ATTRS],
        F.col("n").alias("total_orders"), F.col("spend").alias("total_spend"),
        F.col("lo").alias("min_processed_at"), F.col("hi").alias("max_processed_at"),
        fx.day_span("lo", "hi").alias("total_days"),
    )
    known = before.select("user_id").unionByName(per_batch.where(F.col("batch_id") < last).select("user_id"))
    users.existing_users_semi_join(last_users, known).write.mode("overwrite").parquet(store.path("user_staging"))

    for b in accepted:
        for table in ("orders", "order_line_item_mapping", "user_stats"):
            _mark(spark, store.path(table, f"batch_id={b}"), _DONE)
    return accepted
