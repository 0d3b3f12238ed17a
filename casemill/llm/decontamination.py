"""Detection of benchmark passages in training documents by winnowing, using only DataFrame functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash of every ``w`` consecutive ``k``-grams, so
two texts that share a run of ``k + w - 1`` words select the same k-gram in it. Each benchmark window is anchored at
that k-gram. When a document selects it too, the match is extended to the full window and the words are compared.

The corpus is read once and never shuffled. Its fingerprints are prefiltered with a bounded-size Bloom filter of the
benchmark's fingerprints (no false negatives, few false positives), so the downstream joins stay small even if the
benchmark is too large to broadcast.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from casemill.llm.frames import (
    DOC_KEY,
    to_keyed_documents,
    lower_ascii,
    materialize_lookup,
    stored,
    exclude_documents,
)
from casemill.operators.harmonize import union_by_name
from casemill.operators.joins import Lookup, null_safe_join

WINDOW_WORDS = 10

# Non-alphanumeric ASCII characters separate words. Listing them individually lets the regex use a table lookup.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)

# Texts are winnowed in overlapping chunks so that array sizes stay bounded regardless of document length.
_STRETCH_WORDS = 512

# Maximum number of 64-bit rows in the Bloom filter. The false positive rate is 2% at five million fingerprints.
_SIEVE_ROWS = 1 << 20

_SELECTED_FINGERPRINT_TYPE = "struct<fingerprint: bigint, at: int>"


class _WinnowingScheme(NamedTuple):
    """Winnowing parameters that detect every shared run of ``span`` words, for windows of up to ``longest`` words."""

    span: int
    longest: int

    @property
    def grams(self) -> str:
        return f"grams_{self.span}"

    @property
    def gram_words(self) -> int:
        return self.span // 2 + 1

    @property
    def grams_per_span(self) -> int:
        return self.span - self.gram_words + 1

    def gram_hashes(self) -> Column:
        offsets = range(1, self.gram_words)
        return transform(
            "hashes",
            lambda word_hash, i: xxhash64(
                word_hash, *(get("hashes", i + n) for n in offsets)
            ),
        )

    def new_fingerprint(self, start: Column) -> Column:
        """Return the minimum hash in the span at word ``start``, or null if the previous span chose the same k-gram."""
        left, *middle, right = (
            get(self.grams, start + n) for n in range(-1, self.grams_per_span)
        )
        in_bounds = start + self.span <= size("words")
        if not middle:
            return when(in_bounds, right)
        overlap_min = least(*middle) if len(middle) > 1 else middle[0]
        return when(
            in_bounds & ((start == 0) | (left <= overlap_min) | (right < overlap_min)),
            least(overlap_min, right),
        )

    def lead(self, start: Column) -> Column:
        """Return the word offset of the leftmost minimum-hash k-gram within the span at ``start``."""
        span_hashes = F.slice(self.grams, start + 1, self.grams_per_span)
        return (array_position(span_hashes, array_min(span_hashes)) - 1).cast("int")


def _build_winnowing_schemes(
    window_words: int, lengths: set[int]
) -> list[_WinnowingScheme]:
    """Build one scheme for full windows, plus one for each halved span needed to cover the shorter ``lengths``."""
    spans = [window_words >> shift for shift in range(window_words.bit_length())]
    full_scheme, *shorter_schemes = (
        _WinnowingScheme(span, prev_span - 1)
        for span, prev_span in zip(spans, [window_words + 1, *spans])
    )
    return [
        full_scheme,
        *(
            scheme
            for scheme in shorter_schemes
            if any(scheme.span <= n <= scheme.longest for n in lengths)
        ),
    ]


def _split_overlapping_chunks(
    texts_df: DataFrame, keys: tuple[str, ...], overlap: int
) -> DataFrame:
    """Split each text into one or more overlapping chunks of ``words``, each starting at word offset ``base``."""
    word_pattern = f"[^{_SEPARATORS}]++"
    delimited_word_pattern = f"(?:{word_pattern}[{_SEPARATORS}]*+)"
    chunk_pattern = f"(?=({delimited_word_pattern}{{1,{_STRETCH_WORDS + overlap}}}+)){delimited_word_pattern}{{1,{_STRETCH_WORDS}}}+"
    chunks_df = texts_df.select(
        *keys,
        posexplode_outer(regexp_extract_all("text", lit(chunk_pattern))).alias(
            "number", "part"
        ),
    )
    words = regexp_extract_all(coalesce("part", lit("")), lit(word_pattern), 0)
    return chunks_df.select(
        *keys,
        (coalesce("number", lit(0)) * _STRETCH_WORDS).alias("base"),
        words.alias("words"),
    )


def _with_ngram_hashes(
    chunks_df: DataFrame, schemes: list[_WinnowingScheme]
) -> DataFrame:
    # Uppercasing everything before hashing is far cheaper than lowercasing only A-Z. Candidates are verified later.
    hashed_df = chunks_df.withColumn(
        "hashes", transform("words", lambda word: xxhash64(upper(word)))
    )
    return hashed_df.withColumns(
        {scheme.grams: scheme.gram_hashes() for scheme in schemes}
    )


def _phrase(words: Column | str) -> Column:
    return lower_ascii(array_join(words, " ")).alias("phrase")


def _build_benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct ``item_id`` and ``phrase`` pairs of all sliding windows over the benchmark items."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), col("text").cast("string")
    )
    num_words = size("words")
    return (
        _split_overlapping_chunks(items_df, ("item_id",), window_words - 1)
        .filter(num_words >= when(col("base") == 0, 1).otherwise(window_words))
        .withColumn(
            "first",
            explode(sequence(lit(1), greatest(num_words - window_words + 1, lit(1)))),
        )
        .select("item_id", _phrase(F.slice("words", col("first"), window_words)))
        .distinct()
    )


def _build_anchors(windows_df: DataFrame, scheme: _WinnowingScheme) -> DataFrame:
    """Return the distinct anchors of the windows covered by ``scheme``.

    An anchor has the ``fingerprint`` selected in every occurrence of the window, its word offset ``lead``,
    and the window ``length``.
    """
    words_df = windows_df.select(split("phrase", " ").alias("words")).withColumn(
        "length", size("words")
    )
    hashed_df = _with_ngram_hashes(
        words_df.filter(col("length").between(scheme.span, scheme.longest)), [scheme]
    )
    anchor_columns = {
        "fingerprint": scheme.new_fingerprint(lit(0)),
        "lead": scheme.lead(lit(0)),
    }
    return (
        hashed_df.withColumns(anchor_columns)
        .select(*anchor_columns, "length")
        .distinct()
    )


def _bloom_filter_row(fingerprint: Column) -> Column:
    return fingerprint.bitwiseAND(_SIEVE_ROWS - 1)


def _bloom_filter_mask(fingerprint: Column) -> Column:
    first_bit, second_bit = (
        call_function("shiftleft", expr("1L"), F.hash(fingerprint, lit(n)))
        for n in range(2)
    )
    return first_bit.bitwiseOR(second_bit)


def _prefilter_fingerprints(
    docs_df: DataFrame, anchors_df: DataFrame, schemes: list[_WinnowingScheme]
) -> DataFrame:
    """Return the fingerprints that pass the Bloom filter (``kept``), with the ``context`` words from offset ``start``.

    Each row of ``docs_df`` also produces exactly one row with its word count ``n_words``, which is null in all others.
    """
    fingerprint = col("fingerprint")
    start = col("start")
    max_window_words = schemes[0].longest
    bloom_filter_df = anchors_df.groupBy(
        _bloom_filter_row(fingerprint).alias("row")
    ).agg(bit_or(_bloom_filter_mask(fingerprint)).alias("bits"))
    starts = sequence(lit(0), greatest(size("words") - schemes[-1].span, lit(0)))
    spans_df = _with_ngram_hashes(
        _split_overlapping_chunks(
            to_keyed_documents(docs_df), DOC_KEY, max_window_words - 1
        ),
        schemes,
    ).withColumn("start", explode(starts))
    candidate_columns = {scheme: f"passed_{scheme.span}" for scheme in schemes}
    for scheme, name in candidate_columns.items():
        might_contain = (
            bitwise_not("bits").bitwiseAND(_bloom_filter_mask(fingerprint)) == 0
        )
        spans_df = spans_df.withColumn("fingerprint", scheme.new_fingerprint(start))
        spans_df = spans_df.join(
            broadcast(bloom_filter_df),
            _bloom_filter_row(fingerprint) == col("row"),
            "left",
        )
        spans_df = spans_df.withColumn(name, when(might_contain, fingerprint)).drop(
            "row", "bits"
        )

    is_last_chunk_start = (start == 0) & (size("words") <= _STRETCH_WORDS)
    is_candidate = coalesce(*candidate_columns.values()).isNotNull()
    candidates = array(
        *(
            struct(name, scheme.lead(start)).cast(_SELECTED_FINGERPRINT_TYPE)
            for scheme, name in candidate_columns.items()
        )
    )
    return spans_df.filter(is_candidate | is_last_chunk_start).select(
        *DOC_KEY,
        when(is_last_chunk_start, col("base") + size("words"))
        .cast("bigint")
        .alias("n_words"),
        (col("base") + start).alias("start"),
        candidates.alias("kept"),
        when(
            is_candidate, F.slice("words", start + 1, max_window_words * 3 // 2)
        ).alias("context"),
    )


class _SearchResult(NamedTuple):
    """The benchmark ``windows``, each document's ``n_words`` (``sizes``), and the window occurrences (``matches``)."""

    windows: Lookup
    sizes: DataFrame
    matches: DataFrame


def _search_benchmark_windows(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int
) -> _SearchResult:
    if window_words < 1:
        raise ValueError("a window needs a word or more")
    window_lookup = materialize_lookup(
        _build_benchmark_windows(benchmark_df, window_words)
    )
    lengths = (
        window_lookup.rows.select(size(split("phrase", " ")))
        .distinct()
        .take(window_words)
    )
    schemes = _build_winnowing_schemes(window_words, {length for (length,) in lengths})
    anchor_lookup = materialize_lookup(
        union_by_name(_build_anchors(window_lookup.rows, scheme) for scheme in schemes)
    )
    prefiltered_df = stored(
        _prefilter_fingerprints(docs_df, anchor_lookup.rows, schemes)
    )

    fingerprints_df = prefiltered_df.select(
        *DOC_KEY, "start", "context", inline("kept")
    ).dropna(subset="fingerprint")
    anchor_matches_df = null_safe_join(
        fingerprints_df, anchor_lookup, ["fingerprint"]
    ).withColumn("skipped", col("at") - col("lead"))
    candidates_df = anchor_matches_df.filter(
        "skipped BETWEEN 0 AND size(context) - length"
    ).select(
        *DOC_KEY,
        (col("start") + col("skipped")).alias("start"),
        "length",
        _phrase(F.slice("context", col("skipped") + 1, col("length"))),
    )
    word_counts_df = prefiltered_df.filter(isnotnull("n_words")).select(
        *DOC_KEY, "n_words"
    )
    return _SearchResult(
        window_lookup,
        word_counts_df,
        null_safe_join(candidates_df, window_lookup, ["phrase"], "semi"),
    )


def find_window_occurrences(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each benchmark window occurrence: document key, 0-based word ``start``, ``length`` and ``item_id``."""
    result = _search_benchmark_windows(docs_df, benchmark_df, window_words)
    return null_safe_join(result.matches.distinct(), result.windows, ["phrase"]).drop(
        "phrase"
    )


def _merge_matched_spans(matches_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into ``spans``, with their total length as ``n_hit``."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_df = (
        matches_df.groupBy(*DOC_KEY, "start")
        .agg((col("start") + F.max("length")).alias("end"))
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy(*DOC_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return spans_df.groupBy(*DOC_KEY).agg(
        F.sum(col("end") - col("start")).alias("n_hit"), sorted_spans.alias("spans")
    )


def compute_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Measure the overlap of each row of ``docs_df`` with ``benchmark_df``, which has ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or the whole item if shorter. Words are compared with
    A-Z lowercased. Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by matching windows), the
    sorted ``item_ids`` of those windows as strings, and the merged ``spans`` of matched words as ``[start, end)``.

    A null text has no words, and an item with no words has no windows. Duplicate item IDs are listed once; items with
    a null ID still match but are not listed. Results are keyed by both document ID and text, so only rows that share
    both share a result. An empty benchmark yields no matches, and an empty corpus yields no rows. Other columns are
    ignored.
    """
    result = _search_benchmark_windows(docs_df, benchmark_df, window_words)
    matches_df = stored(result.matches)
    matched_items_df = null_safe_join(
        matches_df.select(*DOC_KEY, "phrase").distinct(), result.windows, ["phrase"]
    )
    item_ids_df = matched_items_df.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    contamination_lookup = materialize_lookup(
        null_safe_join(_merge_matched_spans(matches_df), item_ids_df, DOC_KEY)
    )
    return null_safe_join(result.sizes, contamination_lookup, DOC_KEY, "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        *(coalesce(column, array()).alias(column) for column in ("item_ids", "spans")),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs_df``, unchanged, for which :func:`compute_contamination` finds no matches."""
    return exclude_documents(
        docs_df, _search_benchmark_windows(docs_df, benchmark_df, window_words).matches
    )
