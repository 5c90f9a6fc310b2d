"""Phrases whose words occur together more often than their parts suggest.

The phrases of a language form a weighted automaton: a path of words leads to the
number of places where these words stand side by side. It is built in shards and
put together by ranges of beginnings:

1. A first pass counts hashes of single words and of neighbouring words. Frequent
   ones are marked in a bit filter of fixed size, which may let rare ones through
   but stops no frequent one. A second pass does the same for three words in a row,
   where both pairs are frequent: most longer runs of frequent pairs are rare, and
   there are more of them the more text there is.
2. A third pass turns each task's texts into an automaton of the runs of words
   that pass the filter, and writes its phrases with their weights.
3. The phrases of all tasks are sorted into ranges. Each task goes through one
   range in order, adds equal phrases up and closes a state, with the sum of all
   that lies behind it, when the beginning it stands for is over. States open at
   both ends of a range are summed over ranges.
4. Looking up the parts of a phrase composes the list of parts with the automaton.
   Both are tables with one row a phrase, so this is a join.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.bitfilter import FILTER_BITS, BitFilter
from loglens.llm.textarrays import TO_LOWER, Texts, mix, releasing, span_hashes, text_slices
from loglens.operators.ranking import top_k_per_group
from loglens.session import written

KEY_BITS = 48
"""Bits of a hash that are counted; equal ones of different words may let a rare word through the filter."""

SHIFT = np.uint64(64 - KEY_BITS)

STEP_KEYS = 1 << 20
"""Hashes that a task sorts and counts at a time."""

STEP_PHRASES = 1 << 19
"""Phrases that a task adds up at a time."""

UNKNOWN = "und"

IS_BREAK = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
IS_OUTSIDE = IS_BREAK | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))


class Words:
    """All words of some texts. ``key`` hashes word and language, ``pair`` a word and the next one, where ``joined``.

    ``triple`` hashes a word and the next two.
    """

    def __init__(self, texts: Texts, lang: np.ndarray):
        self.data = TO_LOWER[texts.data]
        inside, breaks = ~IS_OUTSIDE[self.data], np.cumsum(IS_BREAK[self.data], dtype=np.int32)
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        begins[edges] = inside[edges]
        ends[:-1] &= begins[1:] | ~inside[1:]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.text = np.searchsorted(texts.offsets, self.start, "right") - 1
        self.key = mix(span_hashes(self.data, self.start, self.end) + lang[self.text].astype(np.uint64))
        self.joined = (np.diff(self.text) == 0) & (np.diff(breaks[self.start]) == 0)
        self.pair = mix(self.key[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.key[1:])

    def triple(self, at: np.ndarray) -> np.ndarray:
        return mix(self.pair[at] * np.uint64(0x9E3779B97F4A7C15) + self.key[at + 2])

    def linked(self, frequent: BitFilter) -> tuple[np.ndarray, np.ndarray]:
        """Which words may be frequent, and which of them may also be so together with the next one."""
        kept = frequent(self.key >> SHIFT)
        linked = self.joined & kept[:-1] & kept[1:]
        linked[linked] = frequent(self.pair[linked] >> SHIFT)
        return kept, linked

    def spelled(self, at: np.ndarray) -> pa.Array:
        """The words at these places, each with a space after it."""
        count = self.end[at] - self.start[at] + 1
        offsets = np.append(0, np.cumsum(count))
        places = np.arange(offsets[-1]) + np.repeat(self.start[at] - offsets[:-1], count)
        data = np.append(self.data, np.uint8(32))[places]
        data[offsets[1:] - 1] = 32
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _texts(batches):
    """(words, languages of the texts) slice by slice."""
    for batch in batches:
        langs = batch.column(1).dictionary_encode()
        names = np.array(langs.dictionary.to_pylist(), object)
        own = langs.indices.to_numpy()
        hashes = np.array([zlib.crc32(x.encode()) for x in names], np.uint64)
        for first, texts in text_slices(batch.column(0)):
            codes = own[first : first + len(texts)]
            yield Words(texts, hashes[codes]), codes, names


def _counted(keys: list[np.ndarray]) -> pa.RecordBatch:
    found, n = np.unique(np.concatenate(keys) >> SHIFT, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])


def _in_steps(hashes):
    """How often each hash occurs in some arrays, a number of them at a time."""
    held, size = [], 0
    for found in hashes:
        held.append(found)
        size += len(found)
        if size >= STEP_KEYS:
            yield _counted(held)
            held, size = [], 0
    if held:
        yield _counted(held)


def _keys(batches):
    """How often each hash of a word or of two neighbouring words occurs."""
    return _in_steps(found for words, _, _ in _texts(batches) for found in (words.key, words.pair[words.joined]))


def _triples(frequent):
    """How often each hash of three words in a row occurs, where both pairs may be frequent."""

    def run(batches):
        for words, _, _ in _texts(batches):
            _, linked = words.linked(frequent.value)
            yield words.triple(np.flatnonzero(linked[:-1] & linked[1:]))

    return lambda batches: _in_steps(run(batches))


def _automaton(words: Words, codes: np.ndarray, names: np.ndarray, frequent: BitFilter, longest: int) -> list[pa.Table]:
    """(lang, phrase, n): from each word, the longest run of up to ``longest`` words that may be frequent, counted.

    In such a run, all words, pairs and three words in a row pass the filter. The runs
    are followed word by word, all at once. Words that are rare count for the empty phrase.
    """
    (kept, linked), lang = words.linked(frequent), codes[words.text]
    most = np.full(len(linked), min(longest, 2))
    on = np.flatnonzero(linked[:-1] & linked[1:])
    most[on[frequent(words.triple(on) >> SHIFT)]] = longest
    run = kept.astype(np.int64)
    for _ in range(longest - 1):
        run[:-1] = np.where(linked, np.minimum(run[1:] + 1, most), run[:-1])
    rare = np.bincount(lang[~kept], minlength=len(names))
    some = np.flatnonzero(rare)
    out = [(pa.array(names[some], pa.string()), pa.array([b""] * len(some), pa.large_binary()), rare[some])]
    at = np.flatnonzero(kept)
    if len(at):
        _, first, word = np.unique(words.key, return_index=True, return_inverse=True)
        used, letter = np.unique(word[at], return_inverse=True)
        texts, number = words.spelled(first[used]), np.zeros(len(first), np.int64)
        number[used] = np.arange(len(used))
        state, phrase, own = letter, texts, lang[first[used]]
        for depth in range(1, longest + 1):
            over = run[at] == depth
            n = np.bincount(state[over], minlength=len(phrase))
            some = np.flatnonzero(n)
            out.append((pa.array(names[own[some]], pa.string()), phrase.take(pa.array(some)), n[some]))
            at, state = at[~over], state[~over]
            if not len(at):
                break
            steps, after = np.unique(state * len(used) + number[word[at + depth]], return_inverse=True)
            before, letter = steps // len(used), steps % len(used)
            phrase = pc.binary_join_element_wise(phrase.take(pa.array(before)), texts.take(pa.array(letter)), pa.scalar(b"", pa.large_binary()))
            state, own = after, own[before]
    return [pa.table([a, b, pa.array(n)], ["lang", "phrase", "n"]) for a, b, n in out]


def _phrases(frequent, longest: int):
    """Adds the automata of a task's texts up; sums are only passed on early where the different phrases get too many."""

    def summed(tables):
        total = pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
        return pa.table([total["lang"], total["phrase"], total["n_sum"]], ["lang", "phrase", "n"])

    def rows(total):
        return total.set_column(1, "phrase", total["phrase"].cast(pa.binary())).to_batches()

    def run(batches):
        held = []
        for words, codes, names in _texts(batches):
            held += _automaton(words, codes, names, frequent.value, longest)
            if sum(map(len, held)) >= STEP_PHRASES:
                held = [summed(held)]
                if len(held[0]) > STEP_PHRASES // 2:
                    yield from rows(held.pop())
        if held:
            yield from rows(summed(held))

    return run


def _united(min_count: int):
    """Goes through sorted phrases and gives each beginning the sum of all phrases behind it.

    Sums below ``min_count`` are left out, unless the beginning may go on in a neighbouring range.
    """

    def run(batches):
        path: list[list] = []  # open states: beginning, sum, whether it may have begun before this range
        lang, at_start, out = None, True, ([], [], [])

        def close(depth: int, at_end: bool = False):
            while len(path) > depth:
                phrase, n, open_before = path.pop()
                if path:
                    path[-1][1] += n
                if n >= min_count or open_before or at_end:
                    for column, x in zip(out, (lang, phrase, n)):
                        column.append(x)

        def rows():
            types = pa.string(), pa.binary(), pa.int64()
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(out, types)], ["lang", "phrase", "n"])

        for batch in batches:
            for name, phrase, n in zip(*(x.to_pylist() for x in batch.columns)):
                if name != lang:
                    close(0)
                    lang = name
                while path and not phrase.startswith(path[-1][0]):
                    close(len(path) - 1)
                if not path:
                    path.append([b"", 0, at_start])
                done = len(path[-1][0])
                while done < len(phrase):
                    done = phrase.index(b" ", done) + 1
                    path.append([phrase[:done], 0, at_start])
                path[-1][1] += n
                at_start = False
            yield rows()
            for column in out:
                column.clear()
        close(0, at_end=True)
        yield rows()

    return run


def phrase_counts(docs: DataFrame, min_count: int = 100, longest: int = 5, filter_bits: int = FILTER_BITS) -> DataFrame:
    """(lang, phrase, n): how often each phrase of up to ``longest`` words occurs, where that is at least ``min_count``.

    A phrase is UTF-8 with a space after each word; the empty phrase has the number
    of all words of a language, whatever it is. Texts are lower-cased (A-Z) and cut at line
    breaks and the marks ``.,;:!?``, which no phrase crosses; words are separated by
    spaces and tabs. A null language is "und"; null texts have no words.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN))
    texts = docs.select(F.col("text").cast("string").alias("text"), lang.alias("lang"))

    def passing(hashes) -> BitFilter:
        keys = texts.mapInArrow(releasing(hashes), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        return BitFilter(keys.where(F.col("n") >= min_count).select("key"), KEY_BITS, filter_bits)

    share = docs.sparkSession.sparkContext.broadcast
    frequent = share(passing(_keys))
    if longest > 2:
        frequent = share(frequent.value | passing(_triples(frequent)))
    schema = "lang string, phrase binary, n long"
    shards = written(texts.mapInArrow(releasing(_phrases(frequent, longest)), schema), "shard-phrases")
    ranges = shards.repartitionByRange("lang", "phrase").sortWithinPartitions("lang", "phrase")
    sums = ranges.mapInArrow(releasing(_united(min_count)), schema).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return sums.where((F.col("n") >= min_count) | (F.length("phrase") == 0))


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 100, longest: int = 5) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of two words or more.

    ``a`` is how often the phrase occurs, ``n`` the number of all words. A phrase is
    cut in two where that makes its score, floor(1000 * a * n / (l * r)), lowest, in
    the first such place; ``l`` and ``r`` are the counts of the two parts. Phrases
    that only occur inside one longer phrase are left out. Ranks go by score, then
    ``a``, then the phrase in byte order. Counts are as in :func:`phrase_counts`.
    """
    counts = phrase_counts(docs, min_count, longest).withColumn("phrase", F.col("phrase").cast("string"))
    counts = written(counts.withColumn("words", F.size(F.split("phrase", " ")) - 1), "phrase-counts")
    phrases = counts.where("words > 1")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumn("left", F.expr("concat(substring_index(phrase, ' ', k), ' ')"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, length(left) + 1)"))
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    cuts = cuts.join(counts.where("phrase = ''").select("lang", F.col("n").alias("n")), "lang")
    wide = [f"CAST({x} AS DECIMAL(19, 0))" for x in "anlr"]
    score = F.expr(f"(CAST(1000 * {wide[0]} AS DECIMAL(22, 0)) * {wide[1]}) DIV ({wide[2]} * {wide[3]})")
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("cut"))
    # A phrase inside a longer one is also inside one that is longer by a word, and that is as frequent at least.
    parts = F.array(F.expr("concat(substring_index(phrase, ' ', words - 1), ' ')"), F.expr("substring(phrase, instr(phrase, ' ') + 1)"))
    longer = phrases.where("words > 2").select("lang", F.explode(parts).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    own = best.join(longer, ["lang", "phrase"], "left").where("around IS NULL OR around < cut.a").select("lang", F.rtrim("phrase").alias("phrase"), "cut.*")
    ranked = top_k_per_group(own, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "rank")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
