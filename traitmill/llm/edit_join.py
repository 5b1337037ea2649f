"""Find lines within a few edits of an earlier line, using a segment-partition join in Spark SQL.

Each line is split into `max_edits + 1` segments, so a similar line must contain one of them
unchanged at a nearby offset (Pass-Join; Li, Deng, Wang and Feng, 2011). Segments are indexed by
line length and segment number. Each line probes the index with its substrings for every feasible
length, and candidates are verified with a banded bit-parallel edit distance (Hyyrö, 2003).

Lines from the same template share segments, which produces hot keys. Their edits must fall in the
other segments, so those are halved and the unchanged halves added to the key until no key is hot.

A line is identified by `place`, a struct of `doc_id` and `spot` that also defines the line order.
"""

from dataclasses import dataclass
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bit_count,
    call_function,
    col,
    count,
    explode,
    flatten,
    floor,
    get,
    getbit,
    lit,
    min_by,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from traitmill.llm.corpus import bind, join_summary
from traitmill.sources.scratch import materialize
from traitmill.sources.tables import union_by_name

# Maximum number of lines a probe scans per key. Keys with more lines are treated as hot.
CROWD = 2048

# More edits would require too many keys, and shorter segments would match by chance.
MAX_SUPPORTED_EDITS = 4
MIN_SEGMENT_LENGTH = 4


@dataclass(frozen=True)
class EditTolerance:
    """Distinct lines are similar if both have at least `min_length` characters and are within `max_edits`."""

    max_edits: int = 2
    min_length: int = 30

    def __post_init__(self):
        if not 0 <= self.max_edits <= MAX_SUPPORTED_EDITS:
            raise ValueError(f"max_edits must be from 0 to {MAX_SUPPORTED_EDITS}")
        if self.min_length < MIN_SEGMENT_LENGTH * (self.max_edits + 1):
            raise ValueError(
                f"min_length must give each segment {MIN_SEGMENT_LENGTH} characters"
            )

    def choices(self, longer_too: bool) -> list[tuple[int, int, int]]:
        """List the probes as (line length minus indexed length, segment number, shift) tuples.

        The line's own segments come first. A similar line has some unchanged segment `i` with at
        most `i` edits before it and the rest after it, which limits the shifts to probe.
        """
        max_edits = self.max_edits
        own_segments = [(0, segment, 0) for segment in range(max_edits + 1)]
        return own_segments + [
            (length_diff, segment, shift)
            for length_diff in range(-max_edits if longer_too else 0, max_edits + 1)
            for segment in range(max_edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= max_edits - segment
            and (length_diff or shift)
        ]

    def keys(self, line: Column, length: Column, longer_too: bool) -> Column:
        """Return an array with one blocking key per entry in `choices`.

        Pass a precomputed `length` column, otherwise the length is recomputed for every key.
        """

        def build_key(length_diff: int, segment: int, shift: int) -> Column:
            indexed_length = length.cast("bigint") - length_diff
            text = _segment_substring(
                line, indexed_length, self.max_edits + 1, segment, segment + 1, shift
            )
            return xxhash64(indexed_length, lit(segment), text)

        return array(
            *[build_key(*probe_spec) for probe_spec in self.choices(longer_too)]
        )


def suspects(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return the `place`, possibly repeated, of the typically few lines that collide in the index.

    Input lines must be distinct and have `keys` for lines of equal or shorter length; no text is needed.
    The index has one row per key, with a `place` only if it is unique, so the join never fans out.
    """
    index_keys = F.slice("keys", 1, tolerance.max_edits + 1)
    unique_position = struct(
        F.min("doc_id").alias("doc_id"), F.min("spot").alias("spot")
    )
    index = (
        lines.select("place.*", explode(index_keys).alias("key"))
        .groupBy("key")
        .agg(when(count("*") == 1, unique_position).alias("only"))
    )
    probes = lines.select("place.*", explode("keys").alias("key"))
    position = struct("doc_id", "spot")
    collisions = join_summary(probes, index, "key").filter(
        ~position.eqNullSafe(col("only"))
    )
    return collisions.select(explode(array(position, "only")).alias("place")).dropna()


def find_near_duplicate_lines(
    lines: DataFrame, tolerance: EditTolerance, crowd: int = CROWD
) -> DataFrame:
    """Return the `place` of each distinct `line` that is a near-duplicate of an earlier line.

    One match is enough, so a line is compared first with the earliest line under each of its keys,
    then with its closest candidate by fingerprint, and with the rest only if neither matches.
    """
    line = col("line")
    max_edits = tolerance.max_edits
    lines = lines.withColumns({"length": F.length(line), "print": _fingerprint(line)})
    lines = materialize(lines, "suspects")
    probe_spec = lit(list(map(list, tolerance.choices(longer_too=True))))[col("pos")]
    keys = posexplode(tolerance.keys(line, col("length"), longer_too=True)).alias(
        "pos", "key"
    )
    probes = lines.select("place", "print", "length", keys).withColumns(
        {
            "surplus": probe_spec[0],
            "edited": array_remove(lit(list(range(max_edits + 1))), probe_spec[1]),
        }
    )
    index_rows = probes.filter(col("pos") <= max_edits)
    segments = max_edits + 1
    matches = []

    def verify_and_prune(probes: DataFrame, pairs: DataFrame) -> DataFrame:
        matches.append(materialize(_verified(pairs, lines, tolerance), "similar-lines"))
        return probes.join(matches[-1], "place", "left_anti")

    while True:
        index = index_rows.select("key", struct("place", "print").alias("other"))
        buckets = index.groupBy("key").agg(
            F.min("other").alias("other"), count("*").alias("n")
        )
        candidates = join_summary(probes, buckets, "key").filter(
            col("other.place") < col("place")
        )
        candidates = materialize(candidates, "probes")
        probes = verify_and_prune(
            candidates.filter(col("n") > 1).drop("other"),
            _filter_by_fingerprint(candidates, max_edits),
        )
        probes = materialize(probes, "open-probes")

        is_hot_key = (col("n") > crowd) & (col("length") - col("surplus") > segments)
        is_last_round = probes.filter(is_hot_key).isEmpty()
        for select_pairs in (_select_best_candidates, lambda pairs: pairs):
            pairs = _filter_by_fingerprint(
                probes.filter(~is_hot_key).join(index, "key"), max_edits
            )
            probes = verify_and_prune(probes, select_pairs(pairs))
        if is_last_round:
            return union_by_name(*matches)

        hot_probes = materialize(probes.filter(is_hot_key), "crowded-probes")
        segments = 2 * segments
        index_rows = join_summary(
            index_rows, hot_probes.select("key").distinct(), "key"
        )
        index_rows = materialize(
            _refine_blocking_keys(index_rows, lines, segments, max_edits, moves=0),
            "finer-index",
        )
        probes = _refine_blocking_keys(
            hot_probes, lines, segments, max_edits, moves=max_edits
        )


def within_edits(first: Column, second: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance between two strings is at most `max_edits`.

    Two bit vectors hold the positive (`vp`) and negative (`vn`) vertical deltas within a diagonal
    band of the edit matrix. A few bitwise operations advance both by one column, and the
    distance is tracked along the diagonal that ends in the last cell.
    """
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1
    upper_band_mask = (1 << max_edits) - 1

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        fields = {"rises": vp, "falls": vn, "distance": distance}
        return struct(
            *[value.cast("bigint").alias(name) for name, value in fields.items()]
        )

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def is_within_distance(pair: Column) -> Column:
        rows = pair["rows"]
        length_diff = size(pair["rows"]) - size(pair["columns"])

        def advance(state: Column, col_idx: Column) -> Column:
            vp, vn = state["rises"], state["falls"]

            def compute_diagonal_zeros(match_mask: Column) -> Column:
                carry = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
                return carry.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask)

            def compute_next_state(diagonal_zeros: Column) -> Column:
                hp = vn.bitwiseOR(bitwise_nor(diagonal_zeros, vp))
                hn = diagonal_zeros.bitwiseAND(vp)
                shifted_zeros = shiftright(diagonal_zeros, 1)
                return make_state(
                    hn.bitwiseOR(bitwise_nor(shifted_zeros, hp)),
                    shifted_zeros.bitwiseAND(hp),
                    state["distance"]
                    + 1
                    - getbit(diagonal_zeros, max_edits + length_diff),
                )

            char = pair["columns"][col_idx]
            match_mask = sum(
                when(
                    get(rows, col_idx + (bit - max_edits)) == char, 1 << bit
                ).otherwise(0)
                for bit in reversed(range(band_width))
            )
            next_state = bind(
                bind(match_mask.cast("bigint"), compute_diagonal_zeros),
                compute_next_state,
            )
            return when(state["distance"] > max_edits, state).otherwise(next_state)

        col_indices = transform(pair["columns"], lambda _, col_idx: col_idx)
        initial_state = make_state(
            lit(band_mask ^ upper_band_mask), lit(upper_band_mask), F.abs(length_diff)
        )
        return aggregate(col_indices, initial_state, advance)["distance"] <= max_edits

    return bind(
        struct(_chars(first).alias("rows"), _chars(second).alias("columns")),
        is_within_distance,
    )


def _chars(text: Column) -> Column:
    return F.slice(split(text, ""), 1, F.length(text))


def _fingerprint(line: Column) -> Column:
    """Compute a 64-bit fingerprint. Each character bigram flips a bit, so an edit flips at most four."""

    def hash_bigrams(chars: Column) -> Column:
        def flip_bit(acc: Column, i: Column) -> Column:
            bit = F.hash(chars[i - 1], chars[i]).bitwiseAND(63)
            return acc.bitwiseXOR(
                call_function("shiftleft", lit(1).cast("bigint"), bit)
            )

        return aggregate(
            sequence(lit(1), size(chars) - 1), lit(0).cast("bigint"), flip_bit
        )

    return bind(_chars(line), hash_bigrams)


def _segment_substring(
    line: Column, length: Column, segments: int, first, end, shift
) -> Column:
    """Extract segments [`first`, `end`) using the boundaries for `length`, offset by `shift`."""
    start_pos, end_pos = (
        floor(length * boundary / segments) for boundary in (first, end)
    )
    return substring(
        line, (start_pos + shift + 1).cast("int"), (end_pos - start_pos).cast("int")
    )


def _filter_by_fingerprint(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Return the (`place`, `earlier`) pairs whose fingerprints do not rule out a match."""
    hamming_distance = bit_count(col("print").bitwiseXOR(col("other.print"))).alias(
        "flipped"
    )
    pairs = pairs.select("place", col("other.place").alias("earlier"), hamming_distance)
    return pairs.filter(
        (col("flipped") <= 4 * max_edits) & (col("earlier") < col("place"))
    )


def _select_best_candidates(pairs: DataFrame) -> DataFrame:
    """Keep the pair with the lowest Hamming distance per `place`. Numeric aggregates avoid a sort."""
    rank = shiftleft(col("flipped").cast("bigint"), 56) + shiftright(
        xxhash64("earlier"), 8
    )
    fields = [
        min_by(f"earlier.{name}", rank).alias(name) for name in ("doc_id", "spot")
    ]
    return pairs.groupBy("place").agg(struct(*fields).alias("earlier"))


def _verified(
    pairs: DataFrame, lines: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return each distinct `place` whose line is within the edit tolerance of its `earlier` line."""
    texts = lines.select("place", "line")
    pairs = pairs.select("place", "earlier").distinct()
    pairs = pairs.join(texts.toDF("earlier", "earlier_line"), "earlier").join(
        texts, "place"
    )
    is_similar = within_edits(col("line"), col("earlier_line"), tolerance.max_edits)
    return pairs.filter(is_similar.eqNullSafe(True)).select("place").distinct()


def _refine_blocking_keys(
    df: DataFrame, lines: DataFrame, segments: int, max_edits: int, moves: int
) -> DataFrame:
    """Halve the `edited` segments, enumerate which halves hold the edits, and key on the rest.

    The unchanged parts between edits may be shifted by up to `moves` characters in total.
    """
    halves = flatten(
        transform("edited", lambda segment: array(2 * segment, 2 * segment + 1))
    )
    edit_combinations = explode(
        lit(list(map(list, combinations(range(2 * max_edits), max_edits))))
    )
    edit_patterns = (
        df.select(
            "place", "surplus", halves.alias("halves"), edit_combinations.alias("pick")
        )
        .withColumn("edited", transform("pick", lambda i: col("halves")[i]))
        .select("place", "surplus", "edited")
        .distinct()
    )
    shift_patterns = [
        list(accumulate(deltas, initial=0))
        for deltas in product(range(-moves, moves + 1), repeat=max_edits)
        if sum(map(abs, deltas)) <= moves
    ]
    valid_shifts = F.filter(
        lit(shift_patterns), lambda shifts: shifts[max_edits] == col("surplus")
    )
    length = col("length").cast("bigint") - col("surplus")
    bounds = [lit(-1), *(col("edited")[i] for i in range(max_edits)), lit(segments)]
    unchanged_parts = [
        _segment_substring(
            col("line"),
            length,
            segments,
            bounds[part] + 1,
            bounds[part + 1],
            col("by")[part],
        )
        for part in range(max_edits + 1)
    ]
    return (
        edit_patterns.join(lines, "place")
        .withColumn("by", explode(valid_shifts))
        .withColumn("key", xxhash64(length, "edited", *unchanged_parts))
        .drop("line", "by")
    )
