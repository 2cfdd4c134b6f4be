"""Secret scan with multipart credential linking, in DataFrame operations.

Patterns find strong parts (assignments of secrets, access identifiers, long
hexadecimal strings), which are always reported, and weak ones (logins, opaque
keys, endpoints), which mean little alone.  A weak part is reported only when a
part that completes it (a secret for an identifier or endpoint, and the reverse)
overlaps it or lies within the scope before or after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitlog.llm.tables import numbered, read_documents, stored

SCOPE_CHARS = 300

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# kind, role, weak, pattern, least length of the match, a text that every match contains (or None)
KINDS = (
    ("assign", "secret", False, ASSIGN, 0, None),
    ("access", "identifier", False, r"AKIA[A-Z0-9]+", 20, "AKIA"),
    ("hex", "secret", False, r"[0-9a-f]{24,}", 24, None),
    ("login", "identifier", True, r"""(?i:user_?name|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+""", 0, None),
    ("key", "secret", True, r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}={0,2}", 32, None),
    ("endpoint", "endpoint", True, r"""(?<![A-Za-z])[A-Za-z]+://[^\x00-\x20"'<>]+""", 0, "://"),
)
BASE_KINDS = tuple(k[0] for k in KINDS if not k[2])


def candidate_parts(documents: DataFrame) -> DataFrame:
    """Every match of every pattern: ``row_id``, ``rank`` (the kind's place in
    ``KINDS``), ``start`` and ``end`` in code points, end exclusive."""
    columns = []
    for rank, (_, _, _, pattern, least, needle) in enumerate(KINDS):
        regex = F.lit(pattern)
        # The pieces between the matches give their positions.
        found = F.arrays_zip(
            F.transform(F.split("text", pattern, -1), F.length).alias("before"),
            F.transform(
                F.regexp_extract_all("text", regex, F.lit(0)),
                lambda m: F.struct(
                    F.length(m).alias("size"),
                    (F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6 if rank == 0 else F.length(m) >= least).alias("kept"),
                ),
            ).alias("match"),
        )
        gate = F.contains(F.col("text"), F.lit(needle)) if needle else F.col("text").rlike(pattern)
        columns.append(F.struct(F.lit(rank).alias("rank"), F.when(gate, found).alias("found")))
    places = Window.partitionBy("row_id", "rank").orderBy("nth")
    return (
        documents.select("row_id", F.explode(F.array(*columns)).alias("kind"))
        .where("kind.found IS NOT NULL")
        .select("row_id", "kind.rank", F.posexplode("kind.found").alias("nth", "part"))
        .withColumn("end", F.sum(F.expr("part.before + coalesce(part.match.size, 0)")).over(places))
        .where("part.match.kept")
        .select("row_id", "rank", (F.col("end") - F.col("part.match.size")).alias("start"), "end")
    )


def link_parts(parts: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """The strong parts, and the weak ones that a complementary part completes.
    Each comes with its nearest ``partner`` in scope (``start``, ``rank``, ``end``), if any."""

    def ranks(test) -> list[int]:
        return [i for i, kind in enumerate(KINDS) if test(kind)]

    secret = F.col("rank").isin(ranks(lambda k: k[1] == "secret"))
    weak = F.col("rank").isin(ranks(lambda k: k[2]))
    document = Window.partitionBy("row_id")

    def partner(function, columns: tuple[str, ...], place: Window) -> Column:
        """Over the complementary parts up to this one in the order of ``place``."""
        of_secrets, of_others = (function(F.when(test, F.struct(*columns))).over(place) for test in (secret, ~secret))
        return F.when(secret, of_others).otherwise(of_secrets)

    # Of the parts that start no later, the one that ends last is nearest; of the others, the first.
    before = partner(F.max, ("end", "start", "rank"), document.orderBy("start"))
    after = partner(F.min, ("start", "end", "rank"), document.orderBy(F.desc("start")))
    linked = parts.select("*", before.alias("before"), after.alias("after"))
    gaps = [F.struct((gap).alias("gap"), *(F.col(f"{side}.{c}").alias(c) for c in ("start", "rank", "end")))
            for side, gap in (("before", F.col("start") - F.col("before.end")), ("after", F.col("after.start") - F.col("end")))]
    near = F.array_min(F.filter(F.array(*gaps), lambda p: p.gap <= scope))
    linked = linked.withColumn("partner", F.when(near.isNotNull(), F.struct(*(near.getField(c).alias(c) for c in ("start", "rank", "end")))))
    return linked.where(~weak | F.col("partner").isNotNull()).select(*parts.columns, "partner")


def find_secrets(documents: DataFrame) -> DataFrame:
    """Reported parts of each document that has any: ``row_id``, ``parts``,
    an array of (``start``, ``rank``, ``end``) in that order, and ``partners``, the part
    that completes each of them or null.

    ``documents`` needs ``row_id`` and ``text``; null and empty texts have no
    parts.
    """
    parts = stored(candidate_parts(documents), "secret-parts")
    found = link_parts(parts).groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "partner"))).alias("found"))
    part = lambda p: F.struct(p.start.alias("start"), p.rank.alias("rank"), p.end.alias("end"))
    return found.select("row_id", F.transform("found", part).alias("parts"), F.col("found.partner").alias("partners"))


def redact_secrets(documents: DataFrame, placeholder: str = "[secret]") -> DataFrame:
    """``documents`` with every reported secret replaced; identifiers and
    endpoints go with it.  Other columns stay, ``n_chars`` follows the text."""
    rows = numbered(documents)
    found = find_secrets(rows.select("row_id", "row.text"))
    # Walks over the parts; overlapping ones share a placeholder.
    cut = F.expr(f"""aggregate(parts, named_struct('upto', 0L, 'pieces', CAST(array() AS array<string>)),
        (a, p) -> IF(p.start < a.upto, named_struct('upto', greatest(a.upto, p.end), 'pieces', a.pieces), named_struct('upto', p.end,
            'pieces', concat(a.pieces, array(substring(row.text, int(a.upto + 1), int(p.start - a.upto)), '{placeholder}')))),
        a -> concat(array_join(a.pieces, ''), substring(row.text, int(a.upto + 1))))""")
    columns = {name: F.col("row").getField(name) for name in documents.columns}
    columns["text"] = F.when(F.col("parts").isNull(), columns["text"]).otherwise(cut)
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("parts").isNull(), columns["n_chars"]).otherwise(F.length(cut))
    return rows.join(found, "row_id", "left").select(*(column.alias(name) for name, column in columns.items()))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document.  Places read
    ``kind:start:end``; ``base_sha256`` digests those of the strong kinds and
    ``links`` joins those that complete each other with ``+``."""
    documents = numbered(read_documents(spark, data_dir))
    found = find_secrets(documents.select("row_id", "row.text"))
    names = ", ".join(f"'{k[0]}'" for k in KINDS)
    place = "concat(element_at(array(" + names + "), {0}.rank + 1), ':', {0}.start, ':', {0}.end)"
    listed = "array_join(transform({}, p -> " + place.format("p") + "), ',')"
    # Null where a part has no partner, which joining leaves out.
    links = f"array_join(transform(arrays_zip(parts, partners), l -> concat({place.format('l.parts')}, '+', {place.format('l.partners')})), ',')"
    parts = documents.select("row_id", "row.doc_id").join(found, "row_id", "left")
    parts = parts.withColumn("parts", F.coalesce("parts", F.expr("CAST(array() AS array<struct<start: bigint, rank: int, end: bigint>>)")))
    base = f"filter(parts, p -> p.rank < {len(BASE_KINDS)})"
    return parts.select(
        "doc_id",
        *(F.expr(f"CAST(size(filter(parts, p -> p.rank = {i})) AS BIGINT)").alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)),
        F.sha2(F.expr(listed.format(base)).cast("binary"), 256).alias("base_sha256"),
        F.expr(listed.format("parts")).alias("spans"),
        F.coalesce(F.expr(links), F.lit("")).alias("links"),
    )
