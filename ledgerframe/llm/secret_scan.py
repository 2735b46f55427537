"""Secrets in texts, found once per content.

Every version of a text is known by the hash of its content. A ledger keeps, for each content, which
rules in which version have scanned it and what they found. A run scans only what the ledger lacks
and then joins the findings to every document that has the content, so copies cost nothing and a
later run reads only new contents, or all contents for a changed rule. Everything is built of SQL
functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEDGER = ("blob string, scanned array<string>, "
          "matches array<struct<rule:string,marks:array<struct<gap:int,size:int,counts:boolean>>>>")
# Characters of the blocks that a text is cut into for masking.
BLOCK = 1000


class Rule(NamedTuple):
    """A pattern; a match counts if its ``group`` has at least ``least`` characters.

    Raise ``version`` with every change, so that known contents are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# A private key runs to its END line. Where that is missing, it takes the lines of base64 that follow,
# after headers if there are any; line ends may be escaped, as in JSON.
_BREAK = r"""(?:\s|\\[nr]|["',+>])*+"""
_BASE64 = r"""[A-Za-z0-9+/=]{%d,}+(?=[ \t]*+(?:[\r\n\\"']|\z))"""
PRIVATE_KEY = (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
               r"(?:(?:(?!-----)[\s\S])*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
               rf"|(?:{_BREAK}[A-Za-z-]++: [^\r\n\\]*+)*+(?:{_BREAK}{_BASE64 % 16})++(?:{_BREAK}{_BASE64 % 1})?+)?+")

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # Runs are matched whole, so a least length in the pattern drops the same ones as a later test.
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY, version=2),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def _matches(text: str, rule: Rule) -> Column:
    """The rule's leftmost, non-overlapping matches: for each, the characters between it and the match
    before, its own length, and whether it counts. Nothing if there is no match.

    Distances instead of positions let one pass over the text serve all its matches.
    """
    pattern = F.lit(rule.pattern)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    tested = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length) if rule.group else whole
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    marks = F.transform(F.arrays_zip(F.slice(gaps, F.lit(1), F.size(whole)).alias("gap"), whole.alias("size"),
                                     tested.alias("tested")),
                        lambda m: F.struct(m["gap"].alias("gap"), m["size"].alias("size"),
                                           (m["tested"] >= rule.least).alias("counts")))
    return F.when(F.col(text).rlike(rule.pattern), F.struct(F.lit(rule.name).alias("rule"), marks.alias("marks")))


def _placed(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The findings of every content in the ledger, from running totals over the distances."""
    names = F.array(*[F.lit(r.name) for r in rules])
    # Partitioned once, for the windows as well. A content that was scanned twice has the same matches.
    each = (ledger.select("blob", F.explode("matches").alias("one")).select("blob", "one.rule", "one.marks")
            .withColumn("place", F.array_position(names, F.col("rule")) - 1).where("place >= 0")
            .repartition("blob").groupBy("blob", "place").agg(F.first("marks").alias("marks")))
    so_far = Window.partitionBy("blob", "place").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("blob").orderBy("start", "place").rowsBetween(Window.unboundedPreceding, -1)
    kind = F.element_at(F.array(*[F.lit(r.kind) for r in rules]), (F.col("place") + 1).cast("int"))
    found = (each.select("blob", "place", F.posexplode("marks").alias("nth", "mark"))
             .withColumn("end", F.sum(F.col("mark.gap") + F.col("mark.size")).over(so_far).cast("int"))
             .where("mark.counts").withColumn("start", F.col("end") - F.col("mark.size"))
             .withColumn("clear", F.coalesce(F.max("end").over(before), F.lit(0))))
    return found.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(
        "start", F.col("place").cast("int").alias("place"), "end", kind.alias("kind"), "clear"))).alias("findings"))


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` (with a column text) and their ``findings``, ordered by start, then by rule.

    ``ledger`` is a folder that this function creates, reads and appends to. A finding has kind,
    start and end (exclusive) in code points, and ``clear``, where the text begins that no earlier
    finding covers. A missing text counts as empty. Columns of ``docs`` named blob or findings are
    replaced.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger)
    names = F.array(*[F.lit(r.name) for r in rules])
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    versions = docs.drop("findings").withColumn("blob", F.sha2(text, 256))

    contents = versions.select("blob", text.alias("text")).dropDuplicates(["blob"])
    done = known.groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("done"))
    missing = F.array_except(names, F.coalesce("done", F.array().cast("array<string>")))
    todo = (contents.join(done, "blob", "left").withColumn("scanned", missing)
            .where(F.size("scanned") > 0))
    each = [F.when(F.array_contains("scanned", r.name), _matches("text", r)) for r in rules]
    todo.select("blob", "scanned", F.array_compact(F.array(*each)).alias("matches")).write.mode("append").parquet(ledger)

    empty = F.array().cast("array<struct<start:int,place:int,end:int,kind:string,clear:int>>")
    return (versions.join(_placed(spark.read.schema(LEDGER).parquet(ledger), rules), "blob", "left")
            .withColumn("findings", F.coalesce("findings", empty)))


def span_list(findings: Column) -> Column:
    """Findings as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: str, findings: str, mask: str = "[secret]") -> Column:
    """The text with each finding, or run of overlapping findings, replaced by ``mask``.

    The text is cut into blocks once, and each piece between findings is taken from its own blocks, so
    that the work grows with the text and the number of findings, not with their product.
    """
    blocks = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def masked(parts: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            count = F.floor((end - 1) / BLOCK).cast("int") - first + 1
            own = F.array_join(F.slice(parts, first + 1, F.greatest(count, F.lit(0))), "")
            return F.when(end > start, F.substring(own, start % BLOCK + 1, end - start)).otherwise("")

        kept = F.transform(findings, lambda one: F.when(
            one["start"] >= one["clear"], F.concat(piece(one["clear"], one["start"]), F.lit(mask))).otherwise(""))
        last = F.array_max(F.transform(findings, lambda one: one["end"]))
        return F.concat(F.array_join(kept, ""), piece(last, F.length(text)))

    # A lambda's argument is computed once, however often its body uses it.
    whole = F.element_at(F.transform(F.array(blocks), masked), 1)
    return F.when(F.size(findings) > 0, whole).otherwise(F.col(text))
