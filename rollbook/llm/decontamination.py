"""Detect benchmark passages in training documents using a positional inverted index.

The index is a table of postings (term, document, position) for every word in the corpus. Each
window of a benchmark item is looked up by its two rarest terms: their posting lists are shifted by
the terms' offsets in the window and intersected, once for all windows that share those terms and
that gap. The remaining candidate passages are matched against a trie of the windows and then
verified word by word. The work per posting is therefore bounded regardless of the number of
windows, and the result is exact even though terms and documents are keyed by hashes.

Only built-in DataFrame functions are used. A word is a run of ASCII letters, digits and non-ASCII
characters, with A to Z lowercased. Null and empty texts have no words in either table, and very
long texts are indexed whole. Each corpus row is evaluated on its own text, even if its id is null
or duplicated. An item with a null id produces hits but is not listed. Other columns are ignored,
and empty tables produce no matches.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.llm.matches import ascii_lower, let
from rollbook.operators.joins import broadcast_if_small, null_safe_join

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class MatchConfig:
    """Window size and slop for phrase matching.

    A window is `words` consecutive words of an item, or the whole item if it is shorter. A
    proximity match contains the window's words in order, with at most `slop` others in between.
    """

    words: int = 10
    slop: int = 0


def tokenize_words(text: Column) -> Column:
    """Split `text` into an array of words, lowercasing ASCII letters."""
    return F.array_remove(
        F.split(F.coalesce(ascii_lower(text), F.lit("")), _SEPARATORS), ""
    )


def build_postings(docs: DataFrame) -> DataFrame:
    """Build the inverted index of `docs` (doc_id, text). Store it to reuse across benchmarks."""
    words = F.posexplode_outer(tokenize_words(F.col("text"))).alias("position", "word")
    return (
        docs.select(_doc_key(), "text")
        .select("doc_key", words)
        .dropna(subset="position")
        .select(F.hash("word").alias("term"), "doc_key", "position")
    )


def find_matching_passages(
    docs: DataFrame,
    postings: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    materialize: storage.Materializer = storage.stage,
) -> DataFrame:
    """Find where windows of `benchmark` (item_id, text) occur in `docs`, indexed by `postings`.

    Each row has `doc_id`, `doc_key`, `item_id`, the zero-based word position `start`, the `length`
    in words, and `n_inserted`, which is 0 for an exact phrase. `materialize` stores the result.
    """
    with storage.workspace(docs.sparkSession) as materialize_temp:
        windows = materialize_temp(_build_windows(benchmark, config))
        probes = materialize_temp(
            _build_probes(windows, postings, config, materialize_temp)
        )
        candidates = materialize_temp(
            _intersect_postings(postings, probes, materialize_temp)
        )
        passages = _walk(
            _passages(docs, candidates, config), windows, config, materialize_temp
        )
        return materialize(_verify_passages(passages, windows))


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and `n_hit`, the number of words in exact matches.

    `items` lists the ids with exact matches, and `near_items` those with only proximity matches.
    """
    is_exact = F.col("n_inserted") == 0
    spans = F.collect_set(F.when(is_exact, F.struct("start", "length")))
    with storage.workspace(docs.sparkSession) as materialize:
        passages = _index_and_search(docs, benchmark, config, materialize)
        matches_by_doc = storage.stage(
            passages.groupBy("doc_id", "doc_key").agg(
                _count_covered_words(spans).alias("n_hit"),
                F.sort_array(F.collect_set(F.when(is_exact, F.col("item_id")))).alias(
                    "items"
                ),
                F.sort_array(F.collect_set("item_id")).alias("all_items"),
            )
        )
    n_words = F.size(tokenize_words(F.col("text"))).cast("bigint").alias("n_words")
    word_counts = docs.select("doc_id", _doc_key(), n_words)
    return null_safe_join(word_counts, matches_by_doc, ["doc_id", "doc_key"]).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
        F.coalesce(F.array_except("all_items", "items"), F.array()).alias("near_items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows whose text matches any benchmark window, preserving all columns."""
    join_keys = ["doc_id", "doc_key"]
    with storage.workspace(docs.sparkSession) as materialize:
        passages = _index_and_search(docs, benchmark, config, materialize)
        matched_keys = storage.stage(passages.select(*join_keys).distinct())
    keyed_docs = docs.select("doc_id", _doc_key(), F.struct("*").alias("row"))
    return null_safe_join(
        keyed_docs, broadcast_if_small(matched_keys), join_keys, "anti"
    ).select("row.*")


def _index_and_search(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig,
    materialize: storage.Materializer,
) -> DataFrame:
    with storage.staged(build_postings(docs)) as postings:
        return find_matching_passages(docs, postings, benchmark, config, materialize)


def _doc_key() -> Column:
    """Hash the id with the text, so duplicate texts get different keys and do not cause skew."""
    return F.xxhash64("doc_id", "text").alias("doc_key")


def _build_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's distinct windows, with their `words` and trie `nodes`.

    A node is the hash of a word prefix. Short windows are padded with '' so that the leaf node,
    `window`, is always at the same depth.
    """

    def append_child(nodes: Column, word: Column) -> Column:
        return F.array_append(
            nodes, _child_node_hash(F.try_element_at(nodes, F.lit(-1)), word)
        )

    def slice_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - config.words + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(words, start, config.words))

    padded = F.concat(
        "words", F.array_repeat(F.lit(""), config.words - F.size("words"))
    )
    return (
        benchmark.select(
            "item_id",
            F.explode(let(tokenize_words(F.col("text")), slice_windows)).alias("words"),
        )
        .filter(F.size("words") > 0)
        .distinct()
        .withColumn(
            "nodes", F.aggregate(padded, F.array().cast("array<bigint>"), append_child)
        )
        .withColumn("window", F.element_at("nodes", -1))
    )


def _child_node_hash(node: Column, word: Column) -> Column:
    return F.xxhash64(node, word)


def _build_probes(
    windows: DataFrame,
    postings: DataFrame,
    config: MatchConfig,
    materialize: storage.Materializer,
) -> DataFrame:
    """Build index probes: a window's rarest `term`, its `second_term` and each allowed `gap`.

    `offsets` lists how far before the rarest term those windows may start. Windows with a term
    missing from the corpus cannot match and are dropped. A one-word window uses its word twice.
    """
    terms = windows.select("window", "words").distinct()
    terms = terms.select("*", F.posexplode("words").alias("offset", "word"))
    terms = terms.withColumn("term", F.hash("word"))
    query_terms = broadcast_if_small(materialize(terms.select("term").distinct()))
    term_counts = postings.join(query_terms, "term", "semi").groupBy("term").count()
    ranked = (
        null_safe_join(terms, term_counts, ["term"], "inner")
        .groupBy("window", "words")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "term", "offset"))).alias(
                "ranked"
            )
        )
        .filter(F.size("ranked") == F.size("words"))
    )
    rarest = F.get("ranked", 0)
    second_rarest = F.coalesce(F.get("ranked", 1), rarest)
    slop_values = F.explode(F.sequence(F.lit(0), F.lit(config.slop)))
    gap = second_rarest["offset"] - rarest["offset"]
    return (
        ranked.withColumn("between", slop_values)
        .withColumn("before", slop_values)
        .groupBy(
            rarest["term"].alias("term"),
            (gap + F.sign(gap).cast("int") * F.col("between")).alias("gap"),
            second_rarest["term"].alias("second_term"),
        )
        .agg(F.collect_set(rarest["offset"] + F.col("before")).alias("offsets"))
    )


def _shifted(
    postings: DataFrame, probes: DataFrame, materialize: storage.Materializer
) -> DataFrame:
    """Shift the rarest terms' postings by each distinct gap to the second term's position."""
    gaps = materialize(probes.select("term", "gap").distinct())
    probed_postings = postings.join(broadcast_if_small(gaps), "term")
    return probed_postings.withColumn("position", F.col("position") + F.col("gap"))


def _intersect_postings(
    postings: DataFrame, probes: DataFrame, materialize: storage.Materializer
) -> DataFrame:
    """Return each document's candidate `starts`, where both probe terms of a window match."""
    second_terms = materialize(
        probes.select(F.col("second_term").alias("term")).distinct()
    )
    second_postings = postings.join(broadcast_if_small(second_terms), "term", "semi")
    second_postings = second_postings.withColumnRenamed("term", "second_term")
    return (
        _shifted(postings, probes, materialize)
        .join(second_postings, ["doc_key", "position"])
        .join(broadcast_if_small(probes), ["term", "gap", "second_term"])
        .withColumn("offset", F.explode("offsets"))
        .withColumn("start", F.col("position") - F.col("gap") - F.col("offset"))
        .filter(F.col("start") >= 0)
        .groupBy("doc_key")
        .agg(F.collect_set("start").alias("starts"))
    )


def _passages(docs: DataFrame, candidates: DataFrame, config: MatchConfig) -> DataFrame:
    """Extract the `passage` at each candidate `start`, up to the maximum match length."""

    def slice_passages(words: Column) -> Column:
        def passage_at(start: Column) -> Column:
            passage = F.slice(words, start + 1, config.words + config.slop)
            return F.struct(start.alias("start"), passage.alias("passage"))

        return F.transform("starts", passage_at)

    candidate_docs = docs.select("doc_id", _doc_key(), "text")
    candidate_docs = candidate_docs.join(
        broadcast_if_small(candidates.select("doc_key")), "doc_key", "semi"
    )
    return candidate_docs.join(candidates, "doc_key").select(
        "doc_id",
        "doc_key",
        F.inline_outer(let(tokenize_words(F.col("text")), slice_passages)),
    )


def _walk(
    passages: DataFrame,
    windows: DataFrame,
    config: MatchConfig,
    materialize: storage.Materializer,
) -> DataFrame:
    """Traverse the trie, pairing each passage with every `window` it reaches.

    Each step consumes the next word, a later word if slop remains, or the '' that pads a window.
    """
    trie = broadcast_if_small(
        materialize(windows.select(F.explode("nodes").alias("window")).distinct())
    )
    frontier = passages.withColumns(
        {"window": F.lit(None).cast("bigint"), "skipped": F.lit(0)}
    )
    for depth in range(config.words):
        lookahead_size = config.slop - F.col("skipped") + 1 if depth else F.lit(1)
        lookahead = F.slice("passage", depth + F.col("skipped") + 1, lookahead_size)
        n_skipped = F.greatest(
            F.array_position(lookahead, F.col("word")).cast("int") - 1, F.lit(0)
        )
        frontier = frontier.withColumn(
            "word", F.explode_outer(F.array_distinct(F.array_append(lookahead, "")))
        )
        frontier = frontier.withColumns(
            {
                "window": _child_node_hash(F.col("window"), F.col("word")),
                "skipped": F.col("skipped") + n_skipped,
            }
        )
        frontier = null_safe_join(frontier, trie, ["window"], "inner")
    return frontier


def _verify_passages(passages: DataFrame, windows: DataFrame) -> DataFrame:
    """Compare each passage with its window word by word, keeping only true matches."""
    return (
        null_safe_join(
            passages, broadcast_if_small(windows.drop("nodes")), ["window"], "inner"
        )
        .withColumn("length", _matched_length(F.col("passage"), F.col("words")))
        .dropna(subset="length")
        .withColumn("n_inserted", F.col("length") - F.size("words"))
        .select("doc_id", "doc_key", "item_id", "start", "length", "n_inserted")
        .distinct()
    )


def _matched_length(passage: Column, words: Column) -> Column:
    """Return the length of the shortest prefix of `passage` that has `words` as a subsequence.

    The result is null if there is no such prefix or if the first words differ.
    """

    def make_state(n_found: Column, n_read: Column) -> Column:
        return F.struct(n_found.alias("found"), n_read.alias("read"))

    def consume_word(acc: Column, word: Column) -> Column:
        is_match = (word == F.get(words, acc["found"])).cast("int")
        next_state = make_state(acc["found"] + is_match, acc["read"] + 1)
        return F.when(acc["found"] < F.size(words), next_state).otherwise(acc)

    def finish(acc: Column) -> Column:
        return F.when(acc["found"] == F.size(words), acc["read"])

    length = F.aggregate(passage, make_state(F.lit(0), F.lit(0)), consume_word, finish)
    return F.when(F.get(passage, 0) == F.get(words, 0), length)


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one of the (start, length) spans."""

    def make_state(count: Column, end: Column) -> Column:
        return F.struct(count.alias("count"), end.alias("end"))

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["start"] + span["length"])
        return make_state(
            acc["count"] + end - F.greatest(acc["end"], span["start"]), end
        )

    return F.aggregate(F.sort_array(spans), make_state(F.lit(0), F.lit(0)), merge_span)[
        "count"
    ]
