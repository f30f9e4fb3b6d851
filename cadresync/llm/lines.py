"""Remove exact and near-duplicate lines across a corpus using only built-in Spark functions.

Exact duplicates are collapsed first. Each distinct line gets a 64-bit SimHash (Charikar, 2002) and is assigned
to buckets so that any two matching lines share one. Fingerprints within a small Hamming distance must agree
on most of their blocks, so block combinations are the bucket keys for a small radius (Manku, Jain and
Das Sarma, 2007). For a larger radius, the keys are word bigrams. Only lines with a similar fingerprint in
one of their buckets are read again to compute their edit similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_size,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    decode,
    desc,
    equal_null,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from cadresync.functions.arrays import with_majority_bits
from cadresync.functions.bits import hamming_distance, xor_bitmap_aggregates
from cadresync.llm.tables import (
    configured,
    hash_join_settings,
    lean_scratch,
    sample_at_most,
)
from cadresync.operators.graphs import connected_components
from cadresync.operators.joins import lookup_join, remap_values
from cadresync.workspace import ScratchSpace, materialize

_DOCUMENT_KEY_COLUMNS = ["doc_id", "digest"]
_ORDERING_SAMPLE_SIZE = 2000
_FREQUENCY_TIERS = (16, 256, 4096)
_PIVOTS = 16
_MAX_TRACKED_BUCKETS = 16
# Intermediate tables hold hashes, which gain little from dictionary encoding or higher compression levels.
_HASH_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class LineMatchConfig:
    """Criteria for matching two lines as near-duplicates.

    A line is normalised to its lower-cased words; numbers count as words only with `keep_numbers`.
    Two lines match if their fingerprints differ in at most `max_bits` bits and their word-level edit
    distance is at most 100 - `min_percent` percent of the longer line's word count.
    With `max_bits=64`, only the edit distance applies.

    `blocks` and `free_blocks` affect performance, never the result. If `free_blocks` equals `max_bits`, keys
    of 64 * (1 - free_blocks / blocks) fingerprint bits find every match by the pigeonhole principle; this
    width should be about log2 of the number of distinct lines. Otherwise, word bigrams find every match.
    """

    blocks: int = 5
    free_blocks: int = 3
    max_bits: int = 10
    min_percent: int = 80
    keep_numbers: bool = False

    def __post_init__(self) -> None:
        if (
            not 0 <= self.free_blocks < self.blocks <= 64
            or self.max_bits < self.free_blocks
        ):
            raise ValueError(
                "free_blocks must be less than blocks, and no more than max_bits"
            )

    def masks(self) -> list[int]:
        """Return a bitmask for each combination of blocks on which candidates may agree."""
        block_masks = [
            sum(1 << bit for bit in range(block, 64, self.blocks))
            for block in range(self.blocks)
        ]
        return [
            sum(combination)
            for combination in combinations(block_masks, self.blocks - self.free_blocks)
        ]

    def words(self, line: Column) -> Column:
        # Matching whole phrases and splitting on spaces is cheaper than one regex match per word.
        # An explicit character class is a single table lookup, so only other characters need a Unicode category check.
        letter_pattern = r"[\p{L}\p{M}\p{N}]" if self.keep_numbers else r"[\p{L}\p{M}]"
        phrase_pattern = f"(?:[{ascii_lowercase} ]+|{letter_pattern}+)++"
        phrases = regexp_extract_all(lower(line), lit(phrase_pattern), 0)
        return array_remove(split(array_join(phrases, " "), " "), "")


def drop_repeated_lines(
    docs_df: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate lines, keeping the first by `doc_id` and position in each connected component of matches.

    Returns every document with its deduplicated `text`, its original line count `n_lines`, and the
    zero-based positions of its `removed_lines`. Lines without words are always kept. A null text stays
    null and has no lines. Null ids sort first. Rows with the same id and text are treated as one
    document and get the same result.
    """
    keyed_df = docs_df.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("digest")
    )
    with lean_scratch(
        docs_df.sparkSession,
        _HASH_PARQUET_OPTIONS | hash_join_settings(docs_df.sparkSession),
    ) as scratch:
        keys = (
            _block_keys(matching)
            if matching.free_blocks == matching.max_bits
            else _word_pair_keys(docs_df, matching)
        )
        occurrences_df = scratch.keep(
            compute_line_fingerprints(docs_df, matching, keys)
        )
        simhash_aggs = count("*").alias("count"), (
            F.min("line") != F.max("line")
        ).alias("mixed")
        duplicates_df = scratch.keep(
            occurrences_df.groupBy("simhash")
            .agg(*simhash_aggs)
            .filter("count > 1")
            .drop("count")
        )
        shared_buckets_df = _find_shared_buckets(
            occurrences_df, duplicates_df, matching, scratch
        )
        candidates_df = scratch.keep(
            shared_buckets_df.select("simhash")
            .union(duplicates_df.select("simhash"))
            .distinct()
        )
        occurrences_df = scratch.keep(
            lookup_join(
                occurrences_df.drop("buckets"), candidates_df, ["simhash"], "semi"
            )
        )
        location = struct(*_DOCUMENT_KEY_COLUMNS, "position")
        line_aggs = (
            F.min(location).alias("first"),
            F.min("simhash").alias("simhash"),
            count("*").alias("count"),
        )
        lines_df = scratch.keep(occurrences_df.groupBy("line").agg(*line_aggs))
        grouped_df = lookup_join(
            lines_df,
            _group_connected_lines(
                lines_df, shared_buckets_df, keyed_df, matching, scratch
            ),
            ["line"],
            "left",
        )
        repeated_df = grouped_df.filter("count > 1 OR group IS NOT NULL").withColumn(
            "group", coalesce("group", "line")
        )
        canonical_df = lookup_join(
            repeated_df,
            repeated_df.groupBy("group").agg(F.min("first").alias("keeper")),
            ["group"],
        )
        redundant_df = lookup_join(
            occurrences_df, canonical_df.select("line", "keeper"), ["line"]
        ).filter(location != col("keeper"))
        removals_df = materialize(
            redundant_df.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
                sort_array(collect_set("position")).alias("gone")
            )
        )
    joined_df = lookup_join(
        keyed_df,
        removals_df,
        _DOCUMENT_KEY_COLUMNS,
        "left",
        nulls_match=_DOCUMENT_KEY_COLUMNS,
    ).select(
        "row",
        split("row.text", "\n").alias("lines"),
        coalesce("gone", array().cast("array<int>")).alias("gone"),
    )
    retained_positions = array_except(sequence(lit(0), array_size("lines") - 1), "gone")
    updated_row = col("row").withField(
        "text",
        array_join(transform(retained_positions, lambda pos: get("lines", pos)), "\n"),
    )
    return joined_df.select(
        *(
            updated_row[name].alias(name)
            for name in docs_df.drop("n_lines", "removed_lines").columns
        ),
        coalesce(array_size("lines"), lit(0)).alias("n_lines"),
        col("gone").alias("removed_lines"),
    )


def compute_line_fingerprints(
    docs_df: DataFrame,
    matching: LineMatchConfig = LineMatchConfig(),
    keys: Column | None = None,
) -> DataFrame:
    """Return `doc_id`, text `digest`, `position`, `line` (a hash of the words) and `simhash` for each line with words.

    Each SimHash bit is a majority vote over the distinct words. If their count is even, a salted hash of the
    alphabetically first word breaks ties. `keys` is an array computed from the line's `words` or `simhash`;
    its hashes are added as `buckets`, so the text is tokenized only once. No shuffle is required.
    """
    votes_df = _tokenize_lines(docs_df, matching).withColumn(
        "votes", array_distinct("hashes")
    )
    tie_breaker = array(xxhash64(concat(array_min("words"), lit("#"))))
    odd_votes = when(F.size("votes") % 2 == 1, col("votes")).otherwise(
        concat("votes", tie_breaker)
    )
    fingerprints_df = with_majority_bits(
        _with_bigram_ranks(votes_df.withColumn("votes", odd_votes), matching),
        "votes",
        "simhash",
    )
    columns = [*_DOCUMENT_KEY_COLUMNS, "position", "line", "simhash"]
    if keys is None:
        return fingerprints_df.select(*columns)
    buckets = array_distinct(transform("keys", lambda key: F.hash(key)))
    return fingerprints_df.select(*columns, keys.alias("keys")).select(
        *columns, _force_prior_evaluation(buckets, "keys").alias("buckets")
    )


def _force_prior_evaluation(value: Column, *array_columns: str) -> Column:
    """Wrap the higher-order expression `value` so that Spark evaluates `array_columns` in an earlier projection.

    A column referenced only once would be inlined into the higher-order function and interpreted along with it.
    """
    return when(
        expr(" AND ".join(f"size({name}) >= 0" for name in array_columns)), value
    )


def _tokenize_lines(docs_df: DataFrame, matching: LineMatchConfig) -> DataFrame:
    lines_df = docs_df.select(
        "doc_id", xxhash64("text").alias("digest"), "text"
    ).select(
        *_DOCUMENT_KEY_COLUMNS,
        posexplode(split("text", "\n")).alias("position", "content"),
    )
    # Emit the words through a generator; otherwise the pushed-down filter would tokenize every line again.
    tokenized_df = lines_df.select(
        *_DOCUMENT_KEY_COLUMNS,
        "position",
        explode(array(matching.words(col("content")))).alias("words"),
    )
    hashes = transform("words", lambda word: xxhash64(word))
    return tokenized_df.filter(F.size("words") > 0).withColumns(
        {"line": xxhash64("words"), "hashes": hashes}
    )


def _group_connected_lines(
    lines: DataFrame,
    shared: DataFrame,
    keyed_df: DataFrame,
    matching: LineMatchConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Label each `line` in the `shared` buckets with its connected component id, `group`.

    Each bucket's members are compared with its most frequent line (the hub), and non-matching members with
    a few pivots. This connects most of a near-duplicate cluster in linear time. All candidate pairs that are
    still unconnected are then verified too, so hubs and pivots affect only performance.
    """
    encoded_df = scratch.keep(
        _encode_words_as_symbols(
            lookup_join(lines, shared, ["simhash"], "semi"), keyed_df, matching, scratch
        )
    )
    symbols_df = encoded_df.select("line", explode("symbols").alias("symbol"))
    bitmaps_df = symbols_df.groupBy("line").agg(
        count("*").alias("length"), *xor_bitmap_aggregates(col("symbol"))
    )
    line_features_df = scratch.keep(
        lookup_join(lines.drop("first"), bitmaps_df, ["line"])
    )
    members_df = scratch.keep(
        _with_hubs(lookup_join(line_features_df, shared, ["simhash"]))
    )
    hub_pairs_df = members_df.filter("line <> hub").withColumns(
        {"a": least("line", "hub"), "b": greatest("line", "hub")}
    )
    hub_candidates_df = hub_pairs_df.filter(
        _within_hamming_distance("simhash", "hub_simhash", matching)
    )
    hub_edges_df = scratch.keep(
        _filter_by_edit_distance(hub_candidates_df, encoded_df, matching)
    )
    pivots_df = hub_pairs_df.filter(pmod(xxhash64("bucket", "line"), "size") < _PIVOTS)
    pivot_edges_df = _filter_by_edit_distance(
        _pair_up(
            lookup_join(hub_pairs_df, hub_edges_df, ["a", "b"], "anti"),
            pivots_df,
            matching,
        ),
        encoded_df,
        matching,
    )
    components_df = connected_components(hub_edges_df.union(pivot_edges_df))
    # Smaller buckets are already fully compared because every member was a pivot.
    large_buckets_df = scratch.keep(
        remap_values(members_df.filter(col("size") > _PIVOTS), "group", components_df)
    )
    remaining_edges_df = _filter_by_edit_distance(
        _find_cross_group_pairs(large_buckets_df, matching, scratch),
        encoded_df,
        matching,
    )
    merged_df = connected_components(
        remap_values(
            remap_values(remaining_edges_df, "a", components_df), "b", components_df
        )
    )
    return remap_values(
        remap_values(
            encoded_df.selectExpr("line", "line AS group"), "group", components_df
        ),
        "group",
        merged_df,
    )


def _block_keys(matching: LineMatchConfig) -> Column:
    """Build one bucket key per block combination by hashing its mask and the masked `simhash` bits."""
    masks = [int.from_bytes(mask.to_bytes(8), signed=True) for mask in matching.masks()]
    return array(
        *(xxhash64(lit(mask), col("simhash").bitwiseAND(mask)) for mask in masks)
    )


def _word_pair_keys(docs_df: DataFrame, matching: LineMatchConfig) -> Column:
    """Build bucket keys from `words` so that lines within the edit distance threshold share at least one key.

    This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Including boundary markers, a line of n words
    has n + 1 bigrams. An edit changes at most two, so a similar line of any length is missing at most
    2 * n * (100 - min_percent) / 100 of them. In any fixed order, at most that many bigrams therefore precede
    the first shared one. Long words sort first because they tend to be rare. Lines with less than 50%
    similarity may share no bigram, so unigrams are used for such thresholds.
    """
    sample_df = _tokenize_lines(
        sample_at_most(docs_df.select("doc_id", "text"), _ORDERING_SAMPLE_SIZE),
        matching,
    )
    return _frequency_ordered_prefix(_with_bigram_ranks(sample_df, matching))


def _with_bigram_ranks(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Add each line's bigram `ranks` and a `prefix` of the lowest ranks, one more than the allowed edits can change.

    A bigram's rank is a sum of its word ranks, which decrease with word length, so no word is rehashed.
    """
    ngram_size = 2 if matching.min_percent >= 50 else 1
    word_ranks = expr(
        f"zip_with(words, hashes, (w, h) -> {2**48} DIV octet_length(w) + shiftright(h, 32))"
    )
    left_ranks = expr(f"concat(array({2**49}), singles)")
    right_ranks = expr(f"concat(singles, array({2**49}))")
    # The XOR distinguishes a bigram from its reverse. Arrays with non-nullable elements sort much faster.
    bigram_ranks = expr(
        f"zip_with(firsts, seconds, (a, b) -> coalesce((a ^ {0x55555555}L) + b, 0L))"
    )
    max_changed_ngrams = floor(
        F.size("words").cast("long") * ngram_size * (100 - matching.min_percent) / 100
    ).cast("int")
    word_ranks_df = lines.withColumn("singles", word_ranks).withColumns(
        {"firsts": left_ranks, "seconds": right_ranks}
    )
    ranked_df = word_ranks_df.withColumn(
        "ranks",
        (
            _force_prior_evaluation(bigram_ranks, "firsts", "seconds")
            if ngram_size == 2
            else col("seconds")
        ),
    )
    return ranked_df.withColumn(
        "prefix", F.slice(sort_array("ranks"), 1, max_changed_ngrams + 1)
    )


def _frequency_ordered_prefix(sample_df: DataFrame) -> Column:
    """Build a line's `prefix` with the most frequent `ranks` in `sample_df` sorted last to reduce bucket skew.

    Any ordering finds the same matches, so the sample affects only performance.
    """
    counts_df = (
        sample_df.select("line", explode_outer("ranks").alias("rank"))
        .distinct()
        .groupBy("rank")
        .count()
    )
    frequent_ranks = (
        counts_df.filter("count > 2")
        .orderBy(desc("count"), "rank")
        .take(_FREQUENCY_TIERS[-1])
    )
    if not frequent_ranks:
        return col("prefix")
    tier_predicates = [
        f"r IN ({', '.join(f'{rank}L' for rank, _ in frequent_ranks[:size])})"
        for size in _FREQUENCY_TIERS
    ]
    tier_count_sql = " + ".join(
        f"bigint({predicate})" for predicate in tier_predicates[:-1]
    )
    reranked_sql = f"transform(ranks, r -> if({tier_predicates[-1]}, shiftleft(1 + {tier_count_sql}, 56) + r, r))"
    return expr(
        f"if(exists(prefix, r -> {tier_predicates[-1]}), slice(sort_array({reranked_sql}), 1, size(prefix)), prefix)"
    )


def _find_shared_buckets(
    occurrences_df: DataFrame,
    duplicates_df: DataFrame,
    matching: LineMatchConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each `simhash` with the `bucket`s it shares with a similar fingerprint.

    `duplicates_df` holds the fingerprints that occur more than once. The semi-join stops at the first match,
    so it does not enumerate pairs within a near-duplicate cluster. Only fingerprints are shuffled; distinct
    lines with the same fingerprint get a dedicated bucket. Near-duplicates share most of their buckets,
    so buckets with identical members are deduplicated.
    """
    bucketed_df = occurrences_df.select("simhash", "buckets")
    deduped_df = lookup_join(bucketed_df, duplicates_df, ["simhash"], "anti").union(
        lookup_join(bucketed_df, duplicates_df, ["simhash"], "semi").distinct()
    )
    entries_df = deduped_df.select("simhash", explode("buckets").alias("bucket"))
    # Avoid renaming columns so that both sides have the same plan and reuse one shuffle.
    left_df = entries_df.alias("own")
    right_df = entries_df.alias("other")
    join_condition = expr("own.bucket = other.bucket AND own.simhash <> other.simhash")
    matched_df = left_df.join(
        right_df,
        join_condition
        & _within_hamming_distance("own.simhash", "other.simhash", matching),
        "semi",
    )
    # Disable auto-broadcast: Spark estimates one entry per line, far below the exploded size.
    with configured(
        occurrences_df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        shared_buckets_df = scratch.keep(
            matched_df.union(
                duplicates_df.filter("mixed").selectExpr("simhash", "simhash AS bucket")
            )
        )
    # A fingerprint may appear in a bucket more than once. Use sums so that the repeats do not cancel out.
    checksum_aggs = (
        F.sum(shiftright(xxhash64("simhash", lit(salt)), 32)) for salt in range(2)
    )
    checksums_df = (
        shared_buckets_df.groupBy("bucket")
        .agg(*checksum_aggs)
        .toDF("bucket", "high", "low")
    )
    distinct_buckets_df = scratch.keep(
        checksums_df.groupBy("high", "low")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket")
    )
    return scratch.keep(
        lookup_join(
            shared_buckets_df, distinct_buckets_df, ["bucket"], "semi"
        ).distinct()
    )


def _with_hubs(members: DataFrame) -> DataFrame:
    """Add the bucket's `size`, `hub` and `hub_simhash` to each member, and assign it a singleton `group`."""
    hub = F.max(
        struct("count", col("line").alias("hub"), col("simhash").alias("hub_simhash"))
    )
    bucket_stats_df = members.groupBy("bucket").agg(
        hub.alias("best"), count("*").alias("size")
    )
    hubs_df = bucket_stats_df.select("bucket", "size", "best.hub", "best.hub_simhash")
    return lookup_join(members.drop("count"), hubs_df, ["bucket"]).withColumn(
        "group", col("line")
    )


def _find_cross_group_pairs(
    members: DataFrame, matching: LineMatchConfig, scratch: ScratchSpace
) -> DataFrame:
    """Find candidate pairs that share a bucket but belong to different groups.

    At least one line of each pair is outside the bucket's largest group, so that group is never self-joined.
    The first few buckets of each line are tracked to skip pairs already generated in one of them.
    """
    group_sizes_df = members.groupBy("bucket", "group").count()
    bucket_aggs = F.max(struct("count", "group"))["group"].alias("largest"), count(
        "*"
    ).alias("groups")
    multi_group_df = lookup_join(
        members,
        group_sizes_df.groupBy("bucket").agg(*bucket_aggs).filter("groups > 1"),
        ["bucket"],
    )
    tracked_buckets = F.slice(
        sort_array(collect_list("bucket")), 1, _MAX_TRACKED_BUCKETS
    )
    tracked_df = lookup_join(
        multi_group_df,
        multi_group_df.groupBy("line").agg(tracked_buckets.alias("earlier")),
        ["line"],
    )
    tracked_df = scratch.keep(
        tracked_df.withColumn(
            "earlier", F.filter("earlier", lambda bucket: bucket < col("bucket"))
        )
    )
    pairs_df = _pair_up(tracked_df.filter("group <> largest"), tracked_df, matching)
    return pairs_df.filter(
        "(group = largest OR line < other_line) AND NOT arrays_overlap(earlier, other_earlier)"
    )


def _pair_up(
    outsiders: DataFrame, members: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Generate cross-group pairs (`a`, `b`) within each bucket that pass the fingerprint, length and bitmap filters.

    A substitution leaves at most two words unmatched. An insertion or deletion leaves one and changes the length by one.
    """
    renamed_df = outsiders.withColumnsRenamed(
        {name: f"other_{name}" for name in outsiders.columns if name != "bucket"}
    )
    similar_df = lookup_join(members, renamed_df, ["bucket"]).filter(
        _within_hamming_distance("simhash", "other_simhash", matching)
    )
    max_edits = expr(
        f"greatest(length, other_length) * {100 - matching.min_percent} DIV 100"
    )
    differences = hamming_distance("", "other_") + F.abs(
        col("length") - col("other_length")
    )
    candidates_df = similar_df.filter("group <> other_group").filter(
        differences <= 2 * max_edits
    )
    return candidates_df.withColumns(
        {"a": least("line", "other_line"), "b": greatest("line", "other_line")}
    )


def _within_hamming_distance(
    left: str, right: str, matching: LineMatchConfig
) -> Column:
    return bit_count(col(left).bitwiseXOR(col(right))) <= matching.max_bits


def _encode_words_as_symbols(
    lines: DataFrame,
    keyed_df: DataFrame,
    matching: LineMatchConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Encode each `line` as `symbols`, hashing words into about a million code points for word-level edit distance."""
    positions_df = (
        lines.select("line", "first.*")
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(collect_list(struct("line", "position")))
    )
    positions_df = scratch.keep(positions_df.toDF(*_DOCUMENT_KEY_COLUMNS, "at"))
    texts_df = lookup_join(
        keyed_df.select(*_DOCUMENT_KEY_COLUMNS, "row.text"),
        positions_df,
        _DOCUMENT_KEY_COLUMNS,
        nulls_match=_DOCUMENT_KEY_COLUMNS,
    )
    exploded_df = texts_df.select("at", split("text", "\n").alias("contents")).select(
        "contents", inline("at")
    )
    words = matching.words(get("contents", col("position")))
    symbols = transform(words, lambda word: 0x10000 + pmod(F.hash(word), lit(0x100000)))
    return exploded_df.select("line", symbols.alias("symbols")).dropDuplicates(["line"])


def _filter_by_edit_distance(
    pairs_df: DataFrame, encoded_df: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    pairs_df = pairs_df.select("a", "b").distinct()
    joined_df = lookup_join(
        lookup_join(pairs_df, encoded_df.toDF("a", "left"), ["a"]),
        encoded_df.toDF("b", "right"),
        ["b"],
    )
    left, right = col("left"), col("right")
    max_length = greatest(F.size(left), F.size(right))
    min_length = least(F.size(left), F.size(right))
    max_edits = floor(
        max_length.cast("long") * (100 - matching.min_percent) / 100
    ).cast("int")
    # Positional comparison or a common prefix and suffix resolves most pairs in linear time, regardless of length.
    mismatches = F.size(array_remove(zip_with(left, right, equal_null), True))
    common_length = least(
        _common_prefix_length(left, right)
        + _common_prefix_length(reverse(left), reverse(right)),
        min_length,
    )
    distance = call_function(
        "levenshtein", _symbols_to_text(left), _symbols_to_text(right), max_edits
    )
    return joined_df.filter(
        (mismatches <= max_edits)
        | (max_length - common_length <= max_edits)
        | (distance >= 0)
    ).select("a", "b")


def _common_prefix_length(left: Column, right: Column) -> Column:
    return (
        array_position(array_append(zip_with(left, right, equal_null), False), False)
        - 1
    )


def _symbols_to_text(symbols: Column) -> Column:
    hex_digits = array_join(
        transform(symbols, lambda symbol: lpad(F.hex(symbol), 8, "0")), ""
    )
    return decode(unhex(hex_digits), "UTF-32")
