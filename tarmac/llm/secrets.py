"""Finding secrets, and linking the parts of credentials that stand apart.

Strong patterns are reported wherever they match. Weaker ones, such as a user
name, a short password or an address, count only beside what completes them: parts are joined by
distance within a document, and a weak part is reported when at most 200
characters lie between it and its complement.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import stored, whole_text

SEPARATOR = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = rf"(?i:(password|passwd|secret|token|api_?key)){SEPARATOR}([A-Za-z0-9+/_.=-]+)"
# Kind: pattern. The order ranks kinds that start at the same place.
STRONG = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}
WEAK = {
    "identifier": rf"(?i:user(?:name)?|login|client_?id|access_?key_?id){SEPARATOR}[A-Za-z0-9@_.-]+",
    "key": (rf"(?i:password|passwd|secret|token|api_?key|secret_?access_?key){SEPARATOR}[A-Za-z0-9+/_.=-]+"
            rf"|(?i:pass|pwd|auth|private_?key|secret_?key){SEPARATOR}[A-Za-z0-9+/_.=-]" + "{6,}"),
    "endpoint": r"(?:https?|s?ftp|s3|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+",
}
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret",
         "identifier": "identifier", "key": "secret", "endpoint": "endpoint"}
LEAST_VALUE = 12
SCOPE_CHARS = 200
STEPS = "array<struct<kind: string, rank: int, gap: int, length: int, counts: boolean>>"


def _steps(kind: str, pattern: str, rank: int) -> Column:
    """The length of each match in ``text`` and of the stretch before it, in code points."""
    def step(gap: Column, match: Column) -> Column:
        value = F.regexp_extract(match, pattern, 2) if kind == "assign" else None
        counts = match.isNotNull() if value is None else F.char_length(value) >= LEAST_VALUE
        return F.struct(F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), F.char_length(gap).alias("gap"),
                        F.char_length(match).alias("length"), counts.alias("counts"))

    text = F.col("text")
    steps = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), step)
    return F.when(text.rlike(pattern), steps.cast(STEPS)).otherwise(F.array().cast(STEPS))


def found_spans(docs: DataFrame) -> DataFrame:
    """``row, doc_id, start, rank, end, kind``: every strong match, and the weak ones that overlap none.

    Each row of ``docs`` also has one row without a span. Matches and the
    stretches between them alternate, so their lengths add up to the places. A
    weak match overlaps no strong one if those that start before its end all end
    before its start. Both are running sums over the matches of one text, so
    time grows with their number and not with its square.
    """
    patterns = {**STRONG, **WEAK}
    steps = F.concat(*(_steps(kind, pattern, rank) for rank, (kind, pattern) in enumerate(patterns.items())),
                     F.array(F.lit(None).cast(STEPS[len("array<"):-1])))
    matches = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", whole_text().alias("text"))
               .select("row", "doc_id", F.posexplode(steps).alias("place", "step"))
               .select("row", "doc_id", "place", "step.*").repartition("row"))
    so_far = Window.partitionBy("row", "rank").orderBy("place")
    weak = F.col("kind").isin(*WEAK)
    placed = (matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
              .withColumn("start", F.col("end") - F.col("length")).where("kind IS NULL OR counts"))
    # At the same place, a weak end comes before a strong start, as they only touch.
    before = (Window.partitionBy("row").orderBy(F.when(weak, F.col("end")).otherwise(F.col("start")), F.when(weak, 0).otherwise(1))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (placed.withColumn("strong_end", F.max(F.when(~weak, F.col("end"))).over(before))
            .where(F.col("kind").isNull() | ~weak | F.coalesce(F.col("strong_end") <= F.col("start"), F.lit(True)))
            .select("row", "doc_id", "start", "rank", "end", "kind"))


def linked_parts(spans: DataFrame) -> DataFrame:
    """The weak rows of ``spans`` whose complement is near.

    A secret and an identifier complete each other; an endpoint needs both.
    Near means at most 200 characters between the end of one and the start of
    the other. A part belongs to every stretch of 200 characters that it touches.
    Per role, only the earliest start and the latest end of a stretch are joined,
    which tell whether any part is in reach.
    """
    role = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    first_stretch, last_stretch = (F.floor(F.col(place) / SCOPE_CHARS) for place in ("start", "end"))
    parts = spans.where("kind IS NOT NULL").withColumn("own", role[F.col("kind")])
    reach = (parts.select("row", F.col("own").alias("role"), "start", "end",
                          F.explode(F.sequence(first_stretch, last_stretch)).alias("stretch"))
             .groupBy("row", "role", "stretch").agg(F.min("start").alias("first"), F.max("end").alias("last")))
    weak = parts.where(F.col("kind").isin(*WEAK)).withColumn(
        "stretch", F.explode(F.sequence(first_stretch - 1, last_stretch + 1)))
    near = ((F.col("role") != F.col("own"))
            & (F.col("first") - F.col("end") <= SCOPE_CHARS) & (F.col("start") - F.col("last") <= SCOPE_CHARS))
    met = (weak.join(reach, ["row", "stretch"]).where(near).groupBy(*spans.columns, "own")
           .agg(F.bool_or(F.col("role") == "secret").alias("secret"),
                F.bool_or(F.col("role") == "identifier").alias("identifier")))
    complete = (F.when(F.col("own") == "secret", F.col("identifier")).when(F.col("own") == "identifier", F.col("secret"))
                .otherwise(F.col("secret") & F.col("identifier")))
    return met.where(complete).select(*spans.columns)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in each whole text, a row for each row of ``docs``.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``. ``spans``
    lists ``kind:start:end`` by start, in code points with the end exclusive;
    the digest covers those of the strong kinds. Null texts count as empty. Rows
    that repeat an id are scanned each on their own; no documents give no rows.
    """
    spans = stored(found_spans(docs), "secret-spans")
    strong = F.col("kind").isNull() | F.col("kind").isin(*STRONG)
    span = F.when(F.col("kind").isNotNull(), F.struct("start", "rank", "end", "kind"))
    listed = (spans.where(strong).unionByName(linked_parts(spans)).groupBy("row", "doc_id")
              .agg(F.array_sort(F.collect_list(span)).alias("spans"),
                   *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in STRONG)))
    base = F.filter("spans", lambda s: s.kind.isin(*STRONG))
    return listed.select("doc_id", *(f"n_{kind}" for kind in STRONG), F.sha2(_written(base), 256).alias("base_sha256"),
                         _written(F.col("spans")).alias("spans"))
