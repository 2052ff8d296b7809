"""Search for credentials, with weak candidates confirmed by their complementary parts.

Assignments to a secret-like name, cloud access identifiers and long hexadecimal strings are
reported wherever they stand. Long mixed tokens, endpoints and account names are too common
for that: they are reported only when a part that completes a credential lies within the same
scope of the text (an identifier or endpoint for a token; a secret for the other two). The
parts meet in an interval join on (document, scope), so no pairs of a whole document arise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from examflow.llm.text import documents, stored, text_of

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
#: kind: (pattern, group whose length counts, least length, role in a credential)
KINDS = {
    "assign": (ASSIGN, 2, 6, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, "identifier"),
    "hex": (r"[0-9a-f]{24,}", 0, 24, "secret"),
    "key": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[0-9a-f]*[A-Zg-z+/])[A-Za-z0-9+/]{32,}={0,2}", 0, 32, "secret"),
    "endpoint": (r"\b[a-z][a-z0-9+]{1,20}://[^\x20\x09-\x0D\"'<>]+", 0, 1, "endpoint"),
    "account": (r"\b[A-Za-z0-9._+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", 0, 1, "identifier"),
}
STRONG = ("assign", "access", "hex")
COMPLETED_BY = {"key": ("identifier", "endpoint"), "endpoint": ("secret",), "account": ("secret",)}
#: One of these must occur for a text to hold any reportable part.
ANY_PART = (r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{24}"
            r"|(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32}")
SCOPE = 300


def credential_parts(docs: DataFrame) -> DataFrame:
    """(doc_id, _text, kind, role, start, end): every part, weak ones included, at code-point
    positions. The gaps between matches and the matches themselves add up to the positions."""
    text = text_of()
    found = F.array(*[F.struct(
        F.lit(kind).alias("kind"), F.lit(role).alias("role"), F.lit(least).alias("least"),
        F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                     F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("length"),
                     F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("value"),
                     ).alias("matches")) for kind, (pattern, group, least, role) in KINDS.items()])
    so_far = Window.partitionBy("doc_id", "_text", "kind").orderBy("i")
    return (docs.filter(text.rlike(ANY_PART))
            .select("doc_id", F.xxhash64(text).alias("_text"), F.explode(found).alias("f"))
            .select("doc_id", "_text", "f.kind", "f.role", "f.least", F.posexplode("f.matches").alias("i", "m"))
            .filter("m.length is not null").distinct()
            .withColumn("end", F.sum(F.expr("m.gap + m.length")).over(so_far))
            .filter("m.value >= least")
            .select("doc_id", "_text", "kind", "role", F.expr("end - m.length").alias("start"), "end"))


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts with a complementary part at most ``scope`` characters before or after them,
    however long both are: the end of one meets the start of the other."""
    needs = F.create_map(*[x for kind, roles in COMPLETED_BY.items()
                           for x in (F.lit(kind), F.array(*map(F.lit, roles)))])

    def sides(before: str, after: str) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(side).alias("side"), F.col(at).alias("at"))
                                  for side, at in (("before", before), ("after", after))]))

    block = F.floor(F.col("at") / scope)
    weak = (parts.filter(~F.col("kind").isin(*STRONG)).select("*", sides("start", "end"))
            .withColumn("need", F.explode(needs[F.col("kind")]))
            .withColumn("block", F.explode(F.array(block, block + F.when(F.col("side") == "after", 1).otherwise(-1))))
            .alias("w"))
    other = parts.select("*", sides("end", "start")).withColumn("block", block).alias("o")
    near = F.expr("w.doc_id <=> o.doc_id and w._text = o._text and w.side = o.side and w.block = o.block "
                  "and w.need = o.role and if(w.side = 'after', o.at - w.at, w.at - o.at) "
                  f"between 0 and {int(scope)}")
    return weak.join(other, near, "left_semi").select(*parts.columns).distinct()


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """(doc_id, spans): one row per document with its reported parts, (start, rank, kind, end),
    by start and then in the order of ``KINDS``.

    A null or empty text has none. Rows that repeat doc_id and text each get the same spans.
    Other columns of ``docs`` are not read.
    """
    parts = stored(credential_parts(docs), "credential-parts")
    reported = parts.filter(F.col("kind").isin(*STRONG)).unionByName(linked_parts(parts, scope))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = reported.groupBy("doc_id", "_text").agg(F.sort_array(F.collect_set(
        F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans"))
    return (docs.select("doc_id", F.xxhash64(text_of()).alias("_text")).alias("d")
            .join(spans.alias("s"), F.expr("d.doc_id <=> s.doc_id and d._text = s._text"), "left")
            .select("d.doc_id", "spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each plain kind it holds, and where all spans lie."""
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    found = find_secrets(documents(spark, data_dir)).withColumn("spans", F.expr("coalesce(spans, array())"))
    count = "cast(size(filter(spans, s -> s.kind = '{}')) as bigint)"
    return found.select(
        "doc_id", *[F.expr(count.format(kind)).alias(f"n_{kind}") for kind in STRONG],
        F.sha2(F.expr(joined.format(f"filter(spans, s -> s.rank <= {len(STRONG)})")), 256).alias("base_sha256"),
        F.expr(joined.format("spans")).alias("spans"))
