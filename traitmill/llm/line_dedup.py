"""Removing the lines that a corpus has had before, exactly or but for a few edits.

Only hashes of lines are shuffled, until the few lines that could be similar to another are known.
Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    inline,
    lit,
    ltrim,
    posexplode,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from traitmill.llm.corpus import (
    bind,
    document_id,
    hint_hash_join,
    apply_findings,
    text_version,
)
from traitmill.llm.edit_join import (
    CROWD,
    EditTolerance,
    find_near_duplicate_lines,
    suspects,
)
from traitmill.sources.scratch import materialize, settled


def dedup_lines(
    docs: DataFrame, tolerance: EditTolerance = EditTolerance(), crowd: int = CROWD
) -> DataFrame:
    """The documents without each line that is equal or similar to any earlier line.

    Lines lie between line feeds, and are ordered by `doc_id` and then by their place in the text.
    All rows and columns are returned, with `text` shortened, and with `removed_lines` and, of
    these, the `similar_lines` that equal no earlier one. Columns of these names are replaced.

    Blank lines stay, so a text that loses all others is blank, and a null text stays null. Rows
    without an id take no part and stay as they are. Repeated rows count as one and get the same
    result. Different texts under one id are different documents, in an arbitrary but fixed order.
    """
    verdicts = _verdicts(docs, tolerance, crowd)

    def staying(lines: Column) -> Column:
        exempt = transform(
            lines, lambda line, pos: when(_is_blank(line) | col("doc_id").isNull(), pos)
        )
        return sort_array(concat(array_compact(exempt), coalesce("new", array())))

    def shortened(lines: Column) -> Column:
        return array_join(transform(staying(lines), lambda pos: get(lines, pos)), "\n")

    lines = split("doc.text", "\n")
    removed = bind(lines, lambda lines: array_size(lines) - array_size(staying(lines)))
    columns = {
        "text": bind(lines, shortened),
        "removed_lines": coalesce(removed, lit(0)).cast("bigint"),
        "similar_lines": coalesce("similar", lit(0)).cast("bigint"),
    }
    return apply_findings(docs, verdicts, columns)


@settled
def _verdicts(docs: DataFrame, tolerance: EditTolerance, crowd: int) -> DataFrame:
    """Per document: the positions of its `new` lines, and the number of `similar` ones."""
    texts = docs.select(document_id(), text_version(), "text").dropna()
    firsts = materialize(_first_occurrences(texts, tolerance), "distinct-lines")

    wanted = _group_by_document(suspects(firsts, tolerance)).agg(
        collect_set("pos").alias("wanted")
    )
    lines = texts.join(
        hint_hash_join(materialize(wanted, "suspect-places")), ["doc_id", "version"]
    )
    picked = inline(bind(split("text", "\n"), _select_requested_lines))
    lines = lines.select("doc_id", "version", picked).select(_line_position(), "line")
    similar = find_near_duplicate_lines(lines, tolerance, crowd)

    flagged = firsts.select("place", lit(False).alias("is_similar"))
    flagged = flagged.union(similar.select("place", lit(True)))
    dropped = collect_list(when(col("is_similar"), col("pos")))
    return _group_by_document(flagged).agg(
        array_except(collect_list("pos"), dropped).alias("new"),
        size(dropped).alias("similar"),
    )


def _first_occurrences(texts: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """The `place` and `keys` of each distinct line. Tasks combine copies before the shuffle."""
    line, length = col("col"), col("length")
    keys = when(
        length >= tolerance.min_length, tolerance.keys(line, length, longer_too=False)
    )
    keyed = (
        texts.select("doc_id", "version", posexplode(split("text", "\n")))
        .filter(~_is_blank(line))
        .withColumns(
            {"length": F.length(line), "digest": xxhash64(line), "check": F.hash(line)}
        )
        .select("digest", "check", _line_position(), keys.alias("keys"))
    )
    first = F.min(struct("place", "keys")).alias("first")
    return keyed.groupBy("digest", "check").agg(first).select("first.*")


def _select_requested_lines(lines: Column) -> Column:
    return transform(
        "wanted", lambda pos: struct(pos.alias("pos"), get(lines, pos).alias("line"))
    )


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(" \t\x0b\x0c\r")) == ""


def _line_position() -> Column:
    """A line's `doc_id`, and its `spot`: the text's version and the position in one number."""
    spot = shiftleft(col("version").cast("bigint"), 32) + col("pos")
    return struct("doc_id", spot.alias("spot")).alias("place")


def _group_by_document(places: DataFrame) -> GroupedData:
    spot = col("place.spot")
    parts = {
        "doc_id": col("place.doc_id"),
        "version": shiftright(spot, 32).cast("int"),
        "pos": spot.bitwiseAND(0xFFFFFFFF).cast("int"),
    }
    return places.withColumns(parts).groupBy("doc_id", "version")
