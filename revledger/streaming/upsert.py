"""Streaming upsert of the billing log by event id.

Deliveries stream in arrival order in batches of any size. The event table is
kept in buckets by a hash of the event id, each in layers: a micro-batch picks
its latest delivery per id and adds these rows as a new layer under its batch
id. The newest row of an id counts. Layers that are small beside the new one are
merged into it, so a bucket has few of them and, over time, each row is written
again only as often as the table doubles. A small list names the layers that
count. A replay after a failure starts from the same list and replaces its own
output, so nothing is lost or repeated.

A batch's deliveries are shuffled once and written once: a layer also says which
rows the batch changed and what they replaced, and all else follows from there.

Every change of an event's current row gives signed records: ``op = -1``
withdraws the row it replaces, ``op = +1`` inserts the new one. Monthly movements
and data-test alerts are sums of such records, so a replaced row's contribution
goes away. Each customer's last event is kept in layers too, for the customers
that a batch changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.functions.exprs import MONEY_SUM, norm
from revledger.operators.customers import EVENT_ORDER, EVENT_STATE, state_after_last
from revledger.operators.movements import MOVEMENT_TYPES
from revledger.operators.staging import classify_billing_events
from revledger.schemas import BILLING_COLUMNS, BILLING_EVENTS_SCHEMA, EVENT_COLUMNS
from revledger.sources.billing import billing_rules
from revledger.sources.dedupe import content_hash, latest_aggregates, split_valid

#: Parts of the event and customer tables, each with layers of its own.
BUCKETS = 64
LAYERS = "kind string, bucket int, version long, rows long"
#: Of each (kind of table, bucket) the batches that wrote its layers and their rows, oldest first.
Layers = dict[tuple[str, int], list[tuple[int, int]]]
#: An event's columns besides its id.
DETAILS = [c for c in BILLING_COLUMNS if c != "subscription_id"]


def _bucket(key: str) -> Column:
    # The hash by which Spark shuffles too, so that a task has rows of few buckets and writes few files.
    return F.pmod(F.hash(key), F.lit(BUCKETS)).alias("bucket")


def billing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read delivered billing files (Parquet, the log's schema) as a stream.

    ``source`` is a folder that receives delivery files, or a single file,
    which is then watched in its folder by name."""
    reader = spark.readStream.schema(BILLING_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def _details(row: str) -> Column:
    return F.struct(*[F.col(f"{row}.{c}").alias(c) for c in DETAILS])


def movement_deltas(changes: DataFrame) -> DataFrame:
    """Signed contributions of changelog records to the monthly movements."""
    classified = classify_billing_events(changes.withColumn("_op", F.col("op")), keep=("_op",))
    return movement_contributions(classified)


def movement_contributions(classified: DataFrame) -> DataFrame:
    """What each classified row adds to its month: itself, a signed term of each
    movement and whether it is one (a sum is NULL exactly when no term is left),
    and signed counts of sign-up and churn rows. ``_op`` is the row's sign."""
    op, typ, delta = F.col("_op"), F.col("mrr_type"), F.col("mrr_delta")
    columns = [op.alias("n_rows")]
    for name, t in MOVEMENT_TYPES:
        term = F.when(typ == t, delta).otherwise(F.lit(0))
        columns += [(term * op).alias(name), F.when(term.isNotNull(), op).otherwise(0).alias(f"nn_{name}")]
    columns += [
        (delta * op).alias("net_new_mrr"),
        F.when(delta.isNotNull(), op).otherwise(0).alias("nn_net_new_mrr"),
        F.when(typ == "new", op).otherwise(0).alias("n_new"),
        F.when(typ == "churn", op).otherwise(0).alias("n_churn"),
    ]
    return classified.select("event_month", "customer_id", *columns)


def monthly_from_deltas(deltas: DataFrame) -> DataFrame:
    """Monthly movements from accumulated contributions: a month appears
    while it has rows; counts are customers with sign-ups (churns) left."""
    names = [n for n, _ in MOVEMENT_TYPES] + ["net_new_mrr"]
    per_customer = deltas.groupBy("event_month", "customer_id").agg(
        *[F.sum(c).alias(c) for c in ["n_rows", "n_new", "n_churn"] + names + [f"nn_{n}" for n in names]]
    )
    has_id = F.col("customer_id").isNotNull()
    monthly = per_customer.groupBy("event_month").agg(
        F.sum("n_rows").alias("_rows"),
        *[F.sum(n).alias(n) for n in names],
        *[F.sum(f"nn_{n}").alias(f"nn_{n}") for n in names],
        F.count_if((F.col("n_new") > 0) & has_id).alias("new_customers"),
        F.count_if((F.col("n_churn") > 0) & has_id).alias("churned_customers"),
    )
    return monthly.filter(F.col("_rows") > 0).select(
        "event_month",
        *[F.when(F.col(f"nn_{n}") > 0, F.col(n)).cast(MONEY_SUM).alias(n) for n in names],
        "new_customers",
        "churned_customers",
    )


ALERT_CHECKS = ["check_churn_negative", "check_amount_positive", "check_cancel_has_end"]


def alert_deltas(changes: DataFrame) -> DataFrame:
    """Signed alerts of changelog records: (subscription_id, check_name,
    customer_id, event_month, op) for each record failing a check."""
    classified = classify_billing_events(changes.withColumn("_op", F.col("op")), keep=("_op",))
    fired = F.filter(
        F.array(
            F.when((F.col("mrr_type") == "churn") & (F.col("mrr_delta") >= 0), F.lit(ALERT_CHECKS[0])),
            F.when(F.col("mrr_amount") <= 0, F.lit(ALERT_CHECKS[1])),
            F.when((norm("status") == "cancelled") & F.col("end_date").isNull(), F.lit(ALERT_CHECKS[2])),
        ),
        lambda x: x.isNotNull(),
    )
    return classified.select(
        "subscription_id", F.explode(fired).alias("check_name"), "customer_id", "event_month", F.col("_op").alias("op")
    )


class UpsertTable:
    """Folder layout of a streamed event table."""

    def __init__(self, root: str):
        # Named after the layout of the files: with another one the log is read anew.
        self.root = f"{root.rstrip('/')}/layout-2"
        self.state = f"{self.root}/state"
        self.customers = f"{self.root}/customers"
        self.layers = f"{self.root}/layers"
        self.invalid = f"{self.root}/invalid"
        self.movements = f"{self.root}/movement_deltas"
        self.alerts_path = f"{self.root}/alert_deltas"
        self.checkpoint = f"{self.root}/_checkpoint"

    def _write(self, df: DataFrame, folder: str, batch_id: int, *partition_by: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(f"{folder}/batch_id={batch_id}")

    def _current_layers(self, spark: SparkSession, before: int | None = None) -> Layers:
        """The layers that count: for each bucket about the logarithm of its rows."""
        lists = spark.read.schema(LAYERS + ", batch_id long").parquet(self.layers)
        if before is not None:
            lists = lists.where(F.col("batch_id") < before)
        last = lists.agg(F.max("batch_id")).scalar()
        layers: Layers = {}
        for row in sorted(lists.where(F.col("batch_id") == last).where("bucket >= 0").collect()):
            layers.setdefault((row["kind"], row["bucket"]), []).append((row["version"], row["rows"]))
        return layers

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        """The row with the greatest ``at`` of each key, the first column."""
        key, *rest = rows.columns
        return rows.groupBy(key).agg(F.max_by(F.struct(*rest), "at").alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in rest])

    def _read_layers(self, folder: str, empty: DataFrame, layers: Layers, kind: str, touched: list[int] | None = None) -> DataFrame:
        """The rows of all or the touched buckets of one kind, with the columns of ``empty``."""
        own = {b: [f"{folder}/batch_id={v}/bucket={b}" for v, _ in kept] for (k, b), kept in layers.items() if k == kind and (touched is None or b in touched)}
        reader = empty.sparkSession.read.schema(empty.withColumn("at", F.lit(0).cast("long")).schema)
        # A key is in a layer once, so only buckets with several layers need a choice.
        single, several = [paths[0] for paths in own.values() if len(paths) == 1], [p for paths in own.values() if len(paths) > 1 for p in paths]
        parts = [reader.parquet(*single)] if single else []
        parts += [self._newest(reader.parquet(*several))] if several else []
        return reduce(DataFrame.union, parts).drop("at") if parts else empty.limit(0)

    def _add_layer(self, rows: DataFrame, sizes: dict[int, int], folder: str, layers: Layers, kind: str, batch_id: int) -> Layers:
        """Write ``rows``, of which ``sizes`` gives about the number in each bucket, as a
        new layer merged with the latest ones that are not over twice as large, and
        return the layers of these buckets."""
        new, merged = {}, []
        for bucket, size in sizes.items():
            own = list(layers.get((kind, bucket), []))
            while own and own[-1][1] <= 2 * size:
                version, more = own.pop()
                merged.append(f"{folder}/batch_id={version}/bucket={bucket}")
                size += more
            new[kind, bucket] = [*own, (batch_id, size)]
        rows = rows.withColumn("at", F.lit(batch_id).cast("long"))
        if merged:
            rows = self._newest(rows.union(rows.sparkSession.read.schema(rows.schema).parquet(*merged)))
        self._write(rows.withColumn("bucket", _bucket(rows.columns[0])), folder, batch_id, "bucket")
        return new

    def _held(self, spark: SparkSession, layers: Layers, touched: list[int] | None = None) -> DataFrame:
        """The event rows of all or the touched buckets: ``subscription_id, row`` and
        ``tied``, a differing row of the same latest delivery time, if any."""
        details = F.struct(*DETAILS)
        empty = spark.createDataFrame([], BILLING_EVENTS_SCHEMA).select("subscription_id", details.alias("row"), details.alias("tied"))
        return self._read_layers(self.state, empty, layers, "event", touched)

    @staticmethod
    def _sizes(rows: DataFrame, key: str) -> dict[int, int]:
        """How many rows fall into each bucket of ``key``; at most BUCKETS entries."""
        return dict(map(tuple, rows.groupBy(_bucket(key)).count().collect()))

    @staticmethod
    def _merge(news: DataFrame, held: DataFrame) -> DataFrame:
        """The rows of ``held`` after the deliveries of ``news``: ``subscription_id, row,
        tied``, whether this ``changed`` them, and ``was``, the event before."""

        def ranked(row: str, sign: int, rank: str) -> Column:
            hashed = content_hash(["subscription_id", *[f"{row}.{c}" for c in EVENT_COLUMNS if c in DETAILS]])
            values = F.struct((sign * F.unix_micros(f"{row}.ingested_at")).alias(rank), hashed.alias("_h"), *[F.col(f"{row}.{c}").alias(c) for c in DETAILS])
            return F.when(F.col(row).isNotNull(), values)

        before = held.select("subscription_id", "row", "tied", F.coalesce("tied", "row").alias("least"))
        before = before.select("subscription_id", ranked("row", 1, "_rank").alias("_hi"), ranked("least", -1, "_nrank").alias("_lo"))
        both = news.join(before, "subscription_id", "left").select("*", F.greatest("_hi", "_new_hi").alias("_now_hi"), F.least("_lo", "_new_lo").alias("_now_lo"))
        changed = ~(F.col("_hi").eqNullSafe(F.col("_now_hi")) & F.col("_lo").eqNullSafe(F.col("_now_lo")))
        return both.select(
            "subscription_id",
            _details("_now_hi").alias("row"),
            F.when(F.col("_now_hi._h") != F.col("_now_lo._h"), _details("_now_lo")).alias("tied"),
            changed.alias("changed"),
            F.when(changed & (F.col("_hi._h") == F.col("_lo._h")), _details("_hi")).alias("was"),
        )

    def write_batch(self, deliveries: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table; a replay replaces its output."""
        spark = deliveries.sparkSession
        valid, invalid = split_valid(deliveries, billing_rules())
        self._write(invalid.select(*BILLING_COLUMNS, "reason"), self.invalid, batch_id)
        best, least = latest_aggregates(F.unix_micros("ingested_at"), EVENT_COLUMNS, DETAILS, both=True)
        news = valid.groupBy("subscription_id").agg(best.alias("_new_hi"), least.alias("_new_lo"))
        sizes = self._sizes(valid, "subscription_id")
        layers = self._current_layers(spark, batch_id) if batch_id >= 0 else {}
        merged = self._merge(news, self._held(spark, layers, list(sizes)))
        layers |= self._add_layer(merged, sizes, self.state, layers, "event", batch_id)
        written = spark.read.schema(merged.withColumn("at", F.lit(0).cast("long")).schema).parquet(f"{self.state}/batch_id={batch_id}")
        # Rows of older layers merged into this one are no news.
        fresh = written.where((F.col("at") == batch_id) & F.col("changed"))
        out = fresh.where("was is not null").select(F.lit(-1).alias("op"), "subscription_id", "was.*")
        into = fresh.where("tied is null").select(F.lit(1).alias("op"), "subscription_id", "row.*")
        changes = out.union(into)
        self._write(movement_deltas(changes), self.movements, batch_id)
        self._write(alert_deltas(changes), self.alerts_path, batch_id)
        layers |= self._write_customers(changes, layers, batch_id)
        # The row of bucket -1 keeps the list of an empty table readable.
        rows = [("event", -1, -1, 0), *((*key, *layer) for key, own in layers.items() for layer in own)]
        self._write(spark.createDataFrame(rows, LAYERS).coalesce(1), self.layers, batch_id)

    def _write_customers(self, changes: DataFrame, layers: Layers, batch_id: int) -> Layers:
        """Update the last event of the customers in ``changes`` and return the new
        layers of their buckets. ``layers`` already has the batch's events.

        Most changes are settled by the stored last event and the batch. Only a
        customer whose last event went away without a later one in the batch is
        looked up in the event table."""
        spark = changes.sparkSession
        event, op = F.struct(*EVENT_STATE), F.col("op")
        sizes = self._sizes(changes, "customer_id")
        if not sizes:
            return {}
        if not any(kind == "customer" for kind, _ in layers):  # nothing to withdraw yet
            first = changes.groupBy("customer_id").agg(F.max(event).alias("last"))
            return self._add_layer(first, sizes, self.customers, layers, "customer", batch_id)
        news = changes.groupBy("customer_id").agg(F.max(F.when(op == 1, event)).alias("new"), F.max(F.when(op == -1, event)).alias("gone")).persist()
        try:
            held = self._last_events(spark, layers, list(sizes))
            order = {side: F.struct(*[F.col(f"{side}.{c}") for c in EVENT_ORDER]) for side in ("new", "gone")}
            lost = F.col("gone").isNotNull() & F.col("gone").eqNullSafe(F.col("last"))
            merged = news.join(held, "customer_id", "left").select(
                "customer_id",
                F.greatest(F.when(~lost, F.col("last")), "new").alias("last"),
                (lost & (F.col("new").isNull() | (order["new"] < order["gone"]))).alias("open"),
            )
            settled, reopened = merged.where("not open").drop("open"), merged.where("open").select("customer_id")
            if not reopened.isEmpty():
                events = self._events(spark, layers).join(reopened, "customer_id", "left_semi")
                found = events.groupBy("customer_id").agg(F.max(event).alias("last"))
                # Customers without any event stay with a null, which hides their earlier rows.
                settled = settled.union(reopened.join(found, "customer_id", "left"))
            return self._add_layer(settled, sizes, self.customers, layers, "customer", batch_id)
        finally:
            news.unpersist()

    def _last_events(self, spark: SparkSession, layers: Layers, touched: list[int] | None = None) -> DataFrame:
        """``customer_id, last`` of all or the touched buckets."""
        empty = spark.createDataFrame([], BILLING_EVENTS_SCHEMA).select("customer_id", F.struct(*EVENT_STATE).alias("last"))
        return self._read_layers(self.customers, empty, layers, "customer", touched)

    def customer_states(self, spark: SparkSession) -> DataFrame:
        """Every customer's current MRR after its last event."""
        return state_after_last(self._last_events(spark, self._current_layers(spark)).where("last is not null"))

    def ensure(self, spark: SparkSession) -> None:
        """Create the folders empty, so readers work before the first batch."""
        self.write_batch(spark.createDataFrame([], BILLING_EVENTS_SCHEMA), -1)

    def current_events(self, spark: SparkSession) -> DataFrame:
        """The table as it stands: one row per event id, ten columns."""
        return self._events(spark, self._current_layers(spark))

    def _events(self, spark: SparkSession, layers: Layers) -> DataFrame:
        return self._held(spark, layers).where("tied is null").select("subscription_id", "row.*")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Rows that break the table's constraints, and two differing rows of each
        id whose latest deliveries tie. The latter leave when a newer one wins."""
        invalid = spark.read.parquet(self.invalid).drop("batch_id")
        tied = self._held(spark, self._current_layers(spark)).where("tied is not null")
        rows = tied.select("subscription_id", F.inline(F.array("row", "tied")))
        return invalid.unionByName(rows.withColumn("reason", F.lit("conflicting_latest_delivery")))

    def movement_deltas(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.movements).drop("batch_id")

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Alerts standing after all withdrawals."""
        d = spark.read.parquet(self.alerts_path)
        return (
            d.groupBy("subscription_id", "check_name", "customer_id", "event_month")
            .agg(F.sum("op").alias("_n"))
            .filter(F.col("_n") > 0)
            .drop("_n")
        )


def run_upsert(
    spark: SparkSession,
    source: str,
    table_root: str,
    max_files_per_trigger: int | None = None,
) -> UpsertTable:
    """Process every delivery available under ``source`` into the table at
    ``table_root`` and stop; a later call resumes from the checkpoint."""
    table = UpsertTable(table_root)
    table.ensure(spark)
    query = (
        billing_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(table.write_batch)
        .option("checkpointLocation", table.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table
