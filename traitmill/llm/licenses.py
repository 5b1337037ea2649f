"""License detection by hashing canonicalized text.

Text is normalized roughly according to the SPDX matching guidelines, then hash-joined to known
licenses on its digest. Only an entire text, paragraph or line can match, so a license with one
word changed, or one that is merely mentioned, is not detected.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_set,
    concat,
    count,
    explode_outer,
    get,
    inline,
    lit,
    lower,
    md5,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from traitmill.llm.corpus import bind, join_summary, sanitized_text
from traitmill.llm.license_texts import ALL_RIGHTS_RESERVED, known_texts
from traitmill.sources.tables import create_small_dataframe

# Match copyright lines (optionally after comment markers) and numbered or lettered list markers.
COPYRIGHT_PATTERN = (
    r"^[^\p{L}\p{N}©(]*+(?:copyright\s*+(?:\(c\)|©|:|\d{4})|©|\(c\)\s*+\d{4}).*"
)
LIST_MARKER_PATTERN = r"^[^\p{L}\p{N}]*+(?:\d{1,2}|[a-h])[.)]\s"

# Spelling variants and their canonical forms, applied after spaces and hyphens are removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Stripped as part of the copyright notice, unless it is the only content.
RIGHTS_RESERVED_TEXT = "allrightsreserved"

SCOPES = ("text", "paragraph", "line")


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return common licenses and their notices as `license` and `text` columns."""
    return create_small_dataframe(
        spark, list(known_texts()), "license string, text string"
    )


def scan_licenses(docs: DataFrame, known_licenses: DataFrame) -> DataFrame:
    """Match each document's full text, paragraphs and lines against known license texts.

    Returns one row per `doc_id` with `has_license`, the `license` matched at the widest `scope`,
    and all matched `licenses`. Ties are broken by name. A bare "all rights reserved" ranks last.

    On either side, text that is null or has no alphanumeric characters never matches. Known texts
    with a null `license` are ignored. Rows sharing an id, including null, count as one document.
    """
    full_text = array_join(_canonicalize_lines(sanitized_text()), "")
    digests = (
        known_licenses.select("license", _digest(full_text).alias("digest"))
        .groupBy("digest")
        .agg(collect_set("license").alias("licenses"))
    )
    segments = docs.select(
        "doc_id", inline(bind(_canonicalize_lines(sanitized_text()), _split_by_scope))
    )
    matches = segments.select("doc_id", "scope", _digest(col("text")).alias("digest"))
    matches = join_summary(matches, digests, "digest", "left")
    matches = matches.select(
        "doc_id", "scope", explode_outer("licenses").alias("license")
    )

    name = col("license")
    rank = when(name.isNotNull(), struct(name == ALL_RIGHTS_RESERVED, "scope", name))
    return matches.groupBy("doc_id").agg(
        (count(name) > 0).alias("has_license"),
        F.min(rank)["license"].alias("license"),
        get(lit(list(SCOPES)), F.min(rank)["scope"]).alias("scope"),
        sort_array(collect_set(name)).alias("licenses"),
    )


def _canonicalize_lines(text: Column) -> Column:
    """Normalize each line to lowercase letters and digits so matching ignores line wrapping."""

    def canonicalize_line(line: Column) -> Column:
        line = regexp_replace(
            line, f"(?s)^(?:{COPYRIGHT_PATTERN}|{LIST_MARKER_PATTERN})", ""
        )
        return regexp_replace(replace(line, lit(" ")), r"[^\p{L}\p{N}]+", "")

    text = replace(lower(text), lit("&"), lit("and"))
    return transform(split(text, "\n"), canonicalize_line)


def _split_by_scope(lines: Column) -> Column:
    """Return (`text`, `scope`) structs for the full text and its distinct paragraphs and lines."""
    full_text = array(array_join(lines, ""))
    with_breaks = transform(lines, lambda line: when(line == "", "\n").otherwise(line))
    paragraphs = array_except(
        split(array_join(with_breaks, ""), "\n"), concat(full_text, lines)
    )

    def tag_with_scope(texts: Column, scope: int) -> Column:
        return transform(
            texts, lambda text: struct(text.alias("text"), lit(scope).alias("scope"))
        )

    return concat(
        *map(
            tag_with_scope,
            [full_text, paragraphs, array_except(lines, full_text)],
            range(3),
        )
    )


def _digest(canonical: Column) -> Column:
    def normalize_spelling(text: Column, replacement: tuple[str, str]) -> Column:
        return replace(text, *map(lit, replacement))

    terms = when(canonical == RIGHTS_RESERVED_TEXT, canonical)
    terms = terms.otherwise(replace(canonical, lit(RIGHTS_RESERVED_TEXT)))
    return when(
        canonical != "",
        unhex(md5(reduce(normalize_spelling, EQUIVALENT_SPELLINGS.items(), terms))),
    )
