"""Find credentials in texts with built-in functions only.

Known formats are matched by pattern. Other long strings are judged by Shannon
entropy: a window slides over the string, the counts of its characters are
updated by the one that enters and the one that leaves, and the highest window
decides. Each class of characters has a limit of its own, since a smaller
alphabet allows less entropy. Parts between separators are judged by their own
class, so a prefix or a name hides no credential. An allow-list then spares what looks
random but is public, such as UUIDs and checksums named as such.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.spans import SPAN, bound, count_of, listed, masked, matches

KINDS = ("assign", "access", "hex", "random")

#: A name such as `token`, an equals sign or colon, and a value, which is group 2.
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS_KEY = r"AKIA[A-Z0-9]++"
HEX = r"[0-9a-f]++"
LONG_HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"

#: Strings whose entropy is measured: long, with letters and digits.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
#: Least entropy, in bits a character, of the highest window, for strings of each class; the first that fits counts.
#: 98 of 100 windows of random characters from 16, 32, 36 and 62 reach it.
LEAST_BITS = (
    (r"^[0-9a-fA-F]+$", 2.94),
    (r"^([A-Z2-7]+|[a-z2-7]+)$", 3.40),
    (r"^([A-Z0-9]+|[a-z0-9]+)$", 3.44),
    (r"", 3.68),
)
SEPARATORS = r"[+/_=-]+"
#: UUIDs, checksums with their name, and placeholders.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^(sha(1|256|384|512)|md5)[-_=]|example|placeholder|x{6,}|0123456789|abcdefgh|^[a-z]+([-_/][a-z]+)*[-_/]?[0-9]{1,4}$"
)


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any `window` consecutive characters."""
    chars = F.split(value, "")
    return bound(F.struct(chars.alias("chars"), F.array_distinct(chars).alias("kinds")), lambda s: _highest(s.chars, s.kinds, window))


def _highest(chars: Column, kinds: Column, window: int) -> Column:
    kept = "struct<counts:array<int>,total:double,most:double>"
    # n log2 n, the share of a character that occurs n times in a window.
    share = lambda n: F.when(n > 0, n * F.log2(F.greatest(n, F.lit(1)).cast("double"))).otherwise(F.lit(0.0))

    def change(counts: Column, at: Column, by: int) -> Column:
        return F.transform(counts, lambda n, i: n + F.when(i + 1 == at, by).otherwise(0))

    def step(state: Column, i: Column) -> Column:
        enters = F.array_position(kinds, F.element_at(chars, i)).cast("int")
        leaves = F.when(i > window, F.array_position(kinds, F.element_at(chars, F.greatest(i - window, F.lit(1)))).cast("int")).otherwise(F.lit(0))
        gone = F.when(leaves > 0, F.element_at(state.counts, F.greatest(leaves, F.lit(1)))).otherwise(F.lit(0))
        without = F.when(leaves > 0, change(state.counts, leaves, -1)).otherwise(state.counts)
        have = F.element_at(state.counts, enters) - F.when(leaves == enters, 1).otherwise(0)
        total = state.total + share(gone - 1) - share(gone) + share(have + 1) - share(have)
        bits = F.when(i >= window, F.log2(F.lit(float(window))) - total / window).otherwise(F.lit(0.0))
        return F.struct(change(without, enters, 1), total, F.greatest(state.most, bits)).cast(kept)

    return F.aggregate(
        F.sequence(F.lit(1), F.size(chars)),
        F.struct(F.transform(kinds, lambda _: F.lit(0)), F.lit(0.0), F.lit(0.0)).cast(kept),
        step,
        lambda state: state.most,
    )


def scan(docs: DataFrame) -> DataFrame:
    """`docs` with two more columns: `base` (spans of known formats) and `spans` (these and the random strings).

    A null or empty text has no spans; repeated rows give repeated results.
    Columns of `docs` named `base` or `spans` are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    value = F.regexp_extract
    assign = F.filter(matches(text, ASSIGNMENT, "assign"), lambda s: F.length(value(s.value, ASSIGNMENT, 2)) >= 8)
    access = F.filter(matches(text, ACCESS_KEY, "access"), lambda s: F.length(s.value) >= 16)
    found = docs.withColumn("base", F.concat(assign, access, matches(text, LONG_HEX, "hex")))

    def random(value: Column) -> Column:
        mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike(ALLOWED)
        least = F.coalesce(*(F.when(value.rlike(pattern), bits) for pattern, bits in LEAST_BITS))
        return F.when(mixed, highest_entropy(value) >= least).otherwise(F.lit(False))

    def holds_random(value: Column) -> Column:
        parts = F.filter(F.split(value, SEPARATORS), lambda part: F.length(part) >= WINDOW)
        return ~value.rlike(ALLOWED) & F.exists(F.array_distinct(F.concat(F.array(value), parts)), random)

    known = lambda s: F.exists("base", lambda b: (b.start < s.end) & (s.start < b.end))
    more = F.filter(matches(text, CANDIDATE, "random"), lambda s: F.when(known(s), False).otherwise(holds_random(s.value)))
    return found.withColumn("spans", F.concat("base", more).cast(f"array<{SPAN}>"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per document: number of spans of each known format, their digest, and all spans as text."""
    return scan(docs.select("doc_id", "text")).select(
        "doc_id",
        *(count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.col("base"), KINDS), 256).alias("base_sha256"),
        listed(F.col("spans"), KINDS).alias("spans"),
    )


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """All documents, with secrets in their texts masked; `n_chars` follows the text.

    Null and empty texts stay as they are, and repeated rows are masked alike. All
    columns stay, whatever their names.
    """
    found = scan(docs.select(F.struct("*").alias("doc"), "text"))  # so that no name can clash
    text = masked(F.col("text"), F.col("spans"), mask)
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return found.select(*[changed.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])
