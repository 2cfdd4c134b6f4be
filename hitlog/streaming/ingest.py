"""Incremental and streaming intake of landed lines.

Every class here takes in lines slice by slice, as the micro-batches of a stream or
as repeated batch runs, and keeps its tables current after each slice.  A slice
reads only the stored rows it can relate to: those of the same files, dates or
clients.  Repeating a slice changes nothing, and a slice that was stopped between
two tables is completed by the next run.

Results equal a single run over all lines, whatever files, order and slices the
lines came in.  A line can be delivered again, also with other content: lines are
copies of each other only if they landed together, too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlog.functions.grammar import BRONZE_FIELDS
from hitlog.functions.values import (
    CLIENT_ERROR,
    SERVER_ERROR,
    parse_instant,
    status_category,
    truncate_seconds,
    utc_date,
    utc_minute,
)
from hitlog.operators.clean import SILVER_FIELDS, SILVER_KEY, clean_requests, drop_null_keys
from hitlog.operators.parse import BRONZE_SCHEMA, first_landing, parse_access_log, reject_malformed
from hitlog.operators.sessions import SESSION_GAP_SECONDS, link_sessions, sessionize
from hitlog.sinks.scratch import stored
from hitlog.sinks.slices import PartTable, SliceStore, date_part, part_names

LINE_SCHEMA = "file_id bigint, line_no bigint, value string, landed_at timestamp"
POSITION = ("file_id", "line_no")
RECORD_KEY = ("delivery_id", "position", "landed_at")
RECORD_SCHEMA = "delivery_id bigint, position bigint, landed_at timestamp, " + BRONZE_SCHEMA
SILVER_SCHEMA = ", ".join(f"{c} {'timestamp' if c == 'timestamp_normalized' else 'string'}" for c in SILVER_FIELDS)
WATERMARK_DELAY_SECONDS = 2 * 3600
ALERT_WINDOW_SECONDS = 300
ALERT_THRESHOLD = 20
FILES_PER_BATCH = 100
#: Lines are stored by a hash of their file, so that a slice is compared with
#: few of them.
FILE_BUCKETS = 16
#: Silver is merged by date and a hash of the client.  For large logs, choose a
#: number that keeps a date's bucket near 256 MB.
CLIENT_BUCKETS_KEY = "spark.hitlog.silver.clientBuckets"


class LineConsumer(SliceStore):
    """Takes in landed lines.  Batch runs and a stream must not share one root:
    both number slices from 0."""

    #: Kinds of rows that carry the numbers of slices taken in.
    progress = ("lines",)

    def process(self, batch: DataFrame, number: int) -> bool:
        """Take in one slice of landed lines; False when that changed nothing."""
        raise NotImplementedError

    def run_once(self, landed: DataFrame) -> bool:
        """One batch run: take in the lines not yet held, whenever they landed.
        A rerun with nothing new writes nothing."""
        return self.process(landed, 1 + max((n for kind in self.progress for n in self._complete(kind)), default=-1))

    def start_stream(self, landing_dir: str, checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH, file_glob: str | None = None):
        """Start a Structured Streaming query over Parquet files of landed
        lines arriving in ``landing_dir`` (only names matching ``file_glob``
        when given), processing every file available now, with progress kept in
        ``checkpoint_dir``."""
        reader = self.spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        return (
            reader.parquet(landing_dir)
            .writeStream.foreachBatch(lambda df, number: self.process(df, number))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )


class BronzeIngest(LineConsumer):
    """Appends kept lines to a bronze table and rejected ones to a quarantine,
    each line position once.

    If an earlier landing of a line arrives later, it is appended as well, along with
    a row that takes the other one back (``change`` -1).  So each slice tells
    what it changed, and running counts can follow.
    """

    progress = ("bronze", "quarantine")
    schemas = {"bronze": BRONZE_SCHEMA, "quarantine": "value string"}

    def process(self, batch: DataFrame, number: int) -> bool:
        held = any(self._complete(kind) for kind in self.progress)
        buckets = [row[0] for row in batch.select(self._bucket()).distinct().collect()] if held else []
        new = self._take_in(self._parsed(batch), "bronze", number, buckets)
        return self._take_in(reject_malformed(batch), "quarantine", number, buckets) or new

    def _parsed(self, batch: DataFrame) -> DataFrame:
        return parse_access_log(batch, keep=(*POSITION, "landed_at"))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("file_id"), F.lit(FILE_BUCKETS)).cast("int")

    def _changes(self, kind: str, numbers: list[int] | None = None) -> DataFrame:
        folders = [f for n, f in self._complete(kind).items() if numbers is None or n in numbers]
        return self._read(kind, folders, f"change int, file_id bigint, line_no bigint, landed_at timestamp, {self.schemas[kind]}, bucket int")

    def _take_in(self, rows: DataFrame, kind: str, number: int, buckets: list[int]) -> bool:
        """Append what ``rows`` change, compared with the stored rows of their
        files' buckets."""
        complete = self._complete(kind)
        if number in complete:
            return False
        held = first_landing(self._changes(kind).where(F.col("bucket").isin(buckets) & (F.col("change") == 1)))
        columns = [c for c in held.columns if c not in ("change", "bucket", "number", "attempt")]
        pairs = first_landing(rows.select(*columns)).alias("new").join(held.alias("held"), list(POSITION), "left")
        pairs = pairs.where("held.landed_at IS NULL OR new.landed_at < held.landed_at")
        side = lambda name, change: F.struct(F.lit(change).alias("change"), *(F.col(c if c in POSITION else f"{name}.{c}").alias(c) for c in columns))
        changes = pairs.select(F.inline(F.array(side("new", 1), side("held", -1)))).where("landed_at IS NOT NULL")
        changes = changes.withColumn("bucket", self._bucket())
        # Without stored rows, all rows are new: the first one tells that there are changes.
        if complete:
            changes.persist()
        try:
            if (changes if complete else rows).isEmpty():
                return False
            # Brought together by bucket, or every task would write a file for each.
            self._write(changes.hint("rebalance", F.col("bucket")), kind, number, "bucket")
        finally:
            changes.unpersist()
        return True

    def bronze(self) -> DataFrame:
        """Kept lines, once per position, with their earliest landing."""
        return first_landing(self._changes("bronze").where("change = 1")).select(*POSITION, "landed_at", *BRONZE_FIELDS)

    def quarantine(self) -> DataFrame:
        """Lines the grammar rejects, once per position."""
        return first_landing(self._changes("quarantine").where("change = 1")).select(*POSITION, "value", "landed_at")


class TimedIngest(BronzeIngest):
    """Bronze with the instant of each line, for tables derived from it.  Parsing a
    time costs more than reading it, so it is done once, when a line is taken in."""

    schemas = BronzeIngest.schemas | {"bronze": BRONZE_SCHEMA + ", ts timestamp"}

    def _parsed(self, batch: DataFrame) -> DataFrame:
        return super()._parsed(batch).withColumn("ts", parse_instant(F.col("timestamp")))

    def _timed(self, numbers: list[int]) -> DataFrame:
        """What slices changed in bronze, with ``ts``: NULL if a time does not parse."""
        # Slices that a plain bronze ingest stored come without instants.
        return self._changes("bronze", numbers).withColumn("ts", F.coalesce("ts", parse_instant(F.col("timestamp"))))

    def _behind(self, kind: str) -> list[int]:
        """Slices of bronze that a table derived from it has yet to follow."""
        return sorted(set(self._complete("bronze")) - set(self._complete(kind)))


class MinuteCounts(TimedIngest):
    """Running counts per UTC minute: each slice adds what it changed."""

    counts = ("requests", "client_errors", "server_errors")

    def process(self, batch: DataFrame, number: int) -> bool:
        new = super().process(batch, number)
        for n in self._behind("minutes"):
            rows = self._timed([n]).where("ts IS NOT NULL")
            category = status_category(F.col("response_code"))
            classes = (F.lit(True), category == CLIENT_ERROR, category == SERVER_ERROR)
            sums = [F.sum(F.when(c, F.col("change")).otherwise(0)).alias(name) for name, c in zip(self.counts, classes)]
            self._write(rows.groupBy(utc_minute(F.col("ts")).alias("window_start")).agg(*sums), "minutes", n)
        return new

    def read(self) -> DataFrame:
        """Requests, client errors and server errors per UTC minute."""
        rows = self._read("minutes", self._complete("minutes").values(), "window_start timestamp, " + ", ".join(f"{c} bigint" for c in self.counts))
        rows = rows.groupBy("window_start").agg(*(F.sum(c).alias(c) for c in self.counts)).where("requests > 0")
        return rows.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"), *self.counts)


class ErrorAlerts(TimedIngest):
    """Counts client errors per client and five-minute window and appends an
    alert to a sink when a count reaches the threshold, once per window.  The alerts
    of a slice are in the sink before the next slice starts."""

    def __init__(self, spark: SparkSession, root: str, threshold: int = ALERT_THRESHOLD):
        super().__init__(spark, root)
        self.threshold = threshold

    def process(self, batch: DataFrame, number: int) -> bool:
        new = super().process(batch, number)
        for n in self._behind("errors"):
            window = truncate_seconds(F.col("ts"), ALERT_WINDOW_SECONDS).alias("window_start")
            errors = self._timed([n]).where(F.col("ts").isNotNull() & (status_category(F.col("response_code")) == CLIENT_ERROR))
            errors = errors.groupBy("client_ip", window, "request_url").agg(F.sum("change").alias("n"))
            self._write(errors.withColumn("window_date", utc_date(F.col("window_start"))), "errors", n, "window_date")
        for n in self._behind("alerts"):
            self._write(self._due(n), "alerts", n, "window_date")
        return new

    def _errors(self, upto: int | None = None) -> DataFrame:
        folders = [f for n, f in self._complete("errors").items() if upto is None or n <= upto]
        return self._read("errors", folders, "client_ip string, window_start timestamp, request_url string, n bigint, window_date date")

    def _due(self, number: int) -> DataFrame:
        """Windows that a slice brought to the threshold for the first time."""
        touched = self._errors(number).where(F.col("number") == number)
        near = F.col("window_date").isin([row[0] for row in touched.select("window_date").distinct().collect()])
        window = ["client_ip", "window_start"]
        counts = self._errors(number).where(near).join(touched.select(*window).distinct(), window, "left_semi")
        counts = counts.groupBy("window_date", *window).agg(F.sum("n").alias("client_errors")).where(F.col("client_errors") >= self.threshold)
        return counts.join(self.alerts().select(*window), window, "left_anti")

    def alerts(self) -> DataFrame:
        """The sink: each alert with the count when it was raised and the slice
        that did it (``batch_id``)."""
        rows = self._read("alerts", self._complete("alerts").values(), "client_ip string, window_start timestamp, client_errors bigint, window_date date")
        return rows.select("client_ip", "window_start", "client_errors", F.col("number").alias("batch_id"))

    def windows(self) -> DataFrame:
        """All windows at or over the threshold as they stand now, with the
        number of different URLs among their client errors."""
        urls = self._errors().groupBy("client_ip", "window_start", "request_url").agg(F.sum("n").alias("n")).where("n > 0")
        # A missing URL is an error, but no URL.
        windows = urls.groupBy("client_ip", "window_start").agg(F.sum("n").alias("client_errors"), F.count("request_url").alias("distinct_urls"))
        return windows.where(F.col("client_errors") >= self.threshold)


class LateLines(TimedIngest):
    """Diverts lines that come far behind the others to a table of their own and
    passes the rest to silver.

    A line is late if its instant lies more than two hours before the latest
    instant among lines landed strictly earlier.  If lines of an older landing turn
    up, late lines are determined anew; silver keeps what was on time when it came.
    """

    late_schema = "file_id bigint, line_no bigint, landed_at timestamp, event_time timestamp, watermark timestamp, lag_seconds bigint"
    landing_schema = "landed_at timestamp, latest timestamp"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.silver = SilverMerge(spark, self.root + "/silver")
        self.is_late = F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False))

    def process(self, batch: DataFrame, number: int) -> bool:
        new = super().process(batch, number)
        for n in self._behind("late"):
            rows = self._timed([n])
            before, seen = self._since_rebuild("landings", self.landing_schema, n), self._landings(rows)
            last = before.agg(F.unix_micros(F.max("landed_at"))).first()[0]
            older = (F.col("change") < 0) | (F.unix_micros("landed_at") < last)
            if last is not None and not rows.where(F.col("ts").isNotNull() & older).isEmpty():
                bronze = first_landing(self._timed(list(range(n + 1))).where("change = 1").select(*POSITION, "landed_at", "ts"))
                folder = self._write(self._landings(bronze), "landings-rebuilt", n)
                before = self._read("landings-rebuilt", [folder], self.landing_schema)
                self._write(self._late(self._marked(bronze, before)), "late-rebuilt", n)
            else:
                seen = self._read("landings", [self._write(seen, "landings", n)], self.landing_schema)
            marked = self._marked(rows.where("change = 1"), before.select("landed_at", "latest").union(seen.select("landed_at", "latest")))
            self.silver.merge(marked.where(~self.is_late), n)
            self._write(self._late(marked), "late", n)
        return new

    def _since_rebuild(self, kind: str, schema: str, before: int | None = None) -> DataFrame:
        """Rows of the last rebuild and of the slices after it."""
        early = lambda n: before is None or n < before
        rebuilt = {n: f for n, f in self._complete(kind + "-rebuilt").items() if early(n)}
        first = max(rebuilt, default=-1)
        rows = self._read(kind, [f for n, f in self._complete(kind).items() if n > first and early(n)], schema)
        return rows.union(self._read(kind + "-rebuilt", [rebuilt[first]] if rebuilt else [], schema))

    def _landings(self, timed: DataFrame) -> DataFrame:
        return timed.where("ts IS NOT NULL").groupBy("landed_at").agg(F.max("ts").alias("latest"))

    def _marked(self, timed: DataFrame, landings: DataFrame) -> DataFrame:
        """Lines with the ``watermark`` of their landing, NULL if there is none."""
        # The running maximum goes over days, then within a day, so that no
        # single task orders all landings.
        day = F.floor(F.unix_seconds("landed_at") / 86400)
        landings = landings.groupBy("landed_at").agg(F.max("latest").alias("latest")).withColumn("day", day)
        before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        days = landings.groupBy("day").agg(F.max("latest").alias("latest")).select("day", F.max("latest").over(before).alias("before_day"))
        within = Window.partitionBy("day").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
        latest = F.greatest(F.col("within_day"), F.col("before_day"))
        marks = landings.withColumn("within_day", F.max("latest").over(within)).join(days, "day").select(
            "landed_at", F.timestamp_seconds(F.unix_seconds(latest) - WATERMARK_DELAY_SECONDS).alias("watermark")
        )
        # Stored, so that Spark knows how few they are and need not shuffle the lines.
        return timed.join(stored(marks, "watermarks"), "landed_at", "left")

    def _late(self, marked: DataFrame) -> DataFrame:
        return marked.where(self.is_late).select(
            *POSITION,
            "landed_at",
            F.col("ts").alias("event_time"),
            "watermark",
            (F.unix_seconds("watermark") - F.unix_seconds("ts")).alias("lag_seconds"),
        )

    def late(self) -> DataFrame:
        """The late lines with the watermark they missed and by how much."""
        return self._since_rebuild("late", self.late_schema).drop("number", "attempt")


class SilverMerge(LineConsumer):
    """Merges requests into silver by client and time text.  The table is kept by
    UTC date and a hash of the client; a slice reads and replaces only the parts
    that its rows fall into."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = PartTable(spark, self.root, SILVER_SCHEMA)
        self.buckets = int(spark.conf.get(CLIENT_BUCKETS_KEY, "2"))

    progress = ("parts",)

    def _parted(self, rows: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64("client_ip"), F.lit(self.buckets)).cast("string").alias("bucket")
        return _dated(rows).select(*rows.columns, date_part("event_date", bucket).alias("part"))

    def process(self, batch: DataFrame, number: int) -> bool:
        return self.merge(parse_access_log(batch), number)

    def merge(self, requests: DataFrame, number: int) -> bool:
        """Merge bronze-layout rows; False if they were merged before or change
        nothing."""
        if number <= self.table.version():
            return False
        new = self._parted(clean_requests(requests))
        if not self.table.parts():
            # The first rows have nothing to be compared or merged with.
            if found := not drop_null_keys(requests).isEmpty():
                self.table.replace(new, number)
            return found
        new.persist()
        try:
            touched = part_names(new)
            held = self._parted(self.table.read(touched))
            changed = part_names(new.join(held, [F.equal_null(new[c], held[c]) for c in SILVER_FIELDS], "left_anti")) if touched else []
            if changed:
                rows = new.union(held).where(F.col("part").isin(changed))
                self.table.replace(self._parted(clean_requests(rows)), number)
            return bool(changed)
        finally:
            new.unpersist()

    def read(self) -> DataFrame:
        return self.table.read()


class SessionState(LineConsumer):
    """Keeps, per client and UTC date, the visits that lie within the date.  A
    slice updates the dates it touches; reading joins visits over midnight."""

    progress = ("parts",)
    visit_schema = "client_ip string, session_start timestamp, session_end timestamp, requests bigint"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.instants = PartTable(spark, self.root, "client_ip string, timestamp string, ts timestamp")
        self.visits = PartTable(spark, self.root + "/visits", self.visit_schema)

    def process(self, batch: DataFrame, number: int) -> bool:
        dated = lambda rows: rows.withColumn("event_date", utc_date(F.col("ts"))).withColumn("part", date_part("event_date")).drop("event_date")
        if number > self.instants.version():
            rows = parse_access_log(batch).transform(drop_null_keys).select(*SILVER_KEY, parse_instant(F.col("timestamp")).alias("ts"))
            new = dated(rows.where("ts IS NOT NULL").distinct()).persist()
            try:
                held = dated(self.instants.read(part_names(new)))
                changed = part_names(new.join(held, list(SILVER_KEY), "left_anti"))
                if changed:
                    self.instants.replace(new.union(held).where(F.col("part").isin(changed)).distinct(), number)
            finally:
                new.unpersist()
        if self.visits.version() == self.instants.version():
            return False
        # Dates replaced since the visits were last brought up to date.
        behind = [part for part, folder in self.instants.parts().items() if int(folder.split("/number=")[1].split("/")[0]) > self.visits.version()]
        visitor = F.struct("client_ip", "part").alias("visitor")
        visits = sessionize(dated(self.instants.read(behind)).select(visitor, "ts"), "visitor")
        self.visits.replace(visits.select("visitor.*", "session_start", "session_end", "requests"), self.instants.version())
        return True

    def read(self, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
        """All sessions, numbered per client."""
        return link_sessions(self.visits.read(), gap_seconds)


class DatedSilver(LineConsumer):
    """Silver by UTC date.  Each slice's kept lines are stored by date, and the
    dates that they fall on are built anew from all their lines."""

    line_schema = f"file_id bigint, line_no bigint, landed_at timestamp, {BRONZE_SCHEMA}, event_date date"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = PartTable(spark, self.root + "/silver", SILVER_SCHEMA + ", event_date date")

    def _lines(self, after: int = -1) -> DataFrame:
        return self._read("lines", [f for n, f in self._complete("lines").items() if n > after], self.line_schema)

    def _on(self, rows: DataFrame, dates: list) -> DataFrame:
        """Rows of some dates; None stands for times that do not parse."""
        return rows.where(reduce(lambda a, b: a | b, (F.col("event_date").eqNullSafe(F.lit(d).cast("date")) for d in dates), F.lit(False)))

    def process(self, batch: DataFrame, number: int) -> bool:
        found = False
        if number not in self._complete("lines"):
            key = [*POSITION, "landed_at"]
            rows = parse_access_log(batch, keep=tuple(key)).withColumn("event_date", utc_date(parse_instant(F.col("timestamp"))))
            rows = rows.dropDuplicates(key).persist()
            try:
                dates = [row[0] for row in rows.select("event_date").distinct().collect()]
                new = rows.join(self._on(self._lines(), dates).select(*key), key, "left_anti")
                if found := not new.isEmpty():
                    self._write(new, "lines", number, "event_date")
            finally:
                rows.unpersist()
        latest = max(self._complete("lines"), default=-1)
        if latest > self.table.version():
            dates = [row[0] for row in self._lines(self.table.version()).select("event_date").distinct().collect()]
            silver = _dated(clean_requests(self._on(self._lines(), dates)))
            self.table.replace(silver.withColumn("part", date_part("event_date")), latest)
        return found

    def read(self) -> DataFrame:
        return self.table.read()


class RecordMerge(SliceStore):
    """Silver of collector records that are delivered again and corrected.

    Every delivery of a record is kept, and the latest of each counts, so a
    correction takes back what the corrected one did to silver.  Silver is stored by UTC
    date, and only dates that a changed record falls on, before or after, are built
    anew.  Runs may be stopped at any point: the next one goes on from the complete slices.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = PartTable(spark, self.root + "/silver", SILVER_SCHEMA)

    def run_once(self, landed: DataFrame) -> DataFrame:
        """Take in the records not yet held and return silver.  A run without
        new records writes nothing."""
        held = self._complete("records")
        seen = self._read("records", held.values(), RECORD_SCHEMA).select(*RECORD_KEY)
        new = landed.join(seen, list(RECORD_KEY), "left_anti").dropDuplicates(RECORD_KEY)
        latest = max(held, default=-1)
        if not new.isEmpty():
            latest += 1
            self._write(new.select(*RECORD_KEY, *BRONZE_FIELDS), "records", latest)
        if latest > self.table.version():
            parted = lambda rows: rows.withColumn("event_date", utc_date(parse_instant(F.col("timestamp")))).withColumn("part", date_part("event_date"))
            counting = self._counting()
            changed = counting.where(~F.col("old").eqNullSafe(F.col("new")))
            touched = part_names(parted(changed.select(F.explode(F.array_compact(F.array("old", "new"))).alias("row")).select("row.*")))
            rows = clean_requests(parted(counting.select("new.*")).where(F.col("part").isin(touched)))
            self.table.replace(parted(rows).drop("event_date") if touched else None, latest, drop=touched)
        return self.table.read()

    def _counting(self) -> DataFrame:
        """The latest delivery of each record, as ``new``, and the one that counted
        when silver was last written, as ``old``."""
        records = self._read("records", self._complete("records").values(), RECORD_SCHEMA)
        row, written = F.struct(*BRONZE_FIELDS), F.when(F.col("number") <= self.table.version(), F.col("landed_at"))
        return records.groupBy("delivery_id", "position").agg(F.max_by(row, "landed_at").alias("new"), F.max_by(row, written).alias("old"))


def _dated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("event_date", utc_date(F.col("timestamp_normalized")))
