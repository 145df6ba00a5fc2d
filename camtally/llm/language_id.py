"""Language identification by words, backing off to character n-grams (Jauhiainen et al., 2016).

A word that some language knows is scored by its log frequency in each language. Any other word
is scored by the mean over its longest n-grams that some language knows. A language that lacks a
word or n-gram gets a fixed penalty for it, and a text's score is the mean over its words.

A small model goes to every task whole. Of a larger one, tasks get only the frequent words, and all
other words are scored by joins against the stored counts, with the same result.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    log10,
    rint,
    when,
    xxhash64,
)

from camtally.llm.arrays import (
    Ragged,
    distinct,
    find_sorted,
    sizes_to_offsets,
    concat_ranges,
    salt_hashes,
)
from camtally.llm.blocks import (
    block_slices,
    make_list_array,
    map_texts,
    make_struct_array,
)
from camtally.llm.documents import (
    DIGEST,
    DOC_ID,
    TEXT,
    pack_rows,
    unpack_rows,
    sanitized_text,
)
from camtally.llm.words import (
    GAP,
    LETTER,
    CharClassifier,
    as_strings,
    hash_spans,
    utf8_bytes,
)
from camtally.operators.joins import Lookup
from camtally.sources.workspace import materialize

LANG = "lang"
UNDETERMINED = "und"

# The order of an n-gram is its length. Whole words have this one.
_WORD_ORDER = 0
_COUNTING_BLOCK_BYTES = 2**21

# Multiples of this add up exactly, in whatever order a shuffle delivers them.
_GAIN_STEP = 2.0**-30


@dataclass(frozen=True)
class FeatureTable:
    """The words, or the n-grams of one length, by sorted hash, with the languages that know them.

    A gain is the log10 of a frequency over that which an unknown feature is assumed to have.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages in sorted order, and the tables by order of n-gram, words first.

    If the tables hold only the frequent words, `stored` has the gains of all words and n-grams.
    It lasts until the application ends.
    """

    languages: tuple[str, ...]
    tables: tuple[FeatureTable, ...]
    stored: DataFrame | None = None


def train_language_model(
    docs: DataFrame,
    max_ngram: int = 4,
    min_frequency: float = 1e-6,
    max_entries: int = 500_000,
) -> LanguageModel:
    """Count the words and n-grams of all rows with a `lang`; repeated rows count each time.

    Words are runs of letters and marks, in lower case. Everything counted is kept. Tasks receive
    at most `max_entries`: the whole model, or else the most frequent words that have
    `min_frequency` in a language. Unknown features count as a tenth of `min_frequency`, or of the
    least frequency seen if that is lower. Without any word, no language is learned.
    """
    labelled = docs.where(col(LANG).isNotNull()).select(
        LANG, sanitized_text().alias(TEXT)
    )
    words = _sum_counts(
        labelled.mapInArrow(_count_words, f"{LANG} string, word string, count long")
    )
    hashed = f"{LANG} string, order int, feature long, count long"
    features = materialize(
        _sum_counts(words.mapInArrow(partial(_count_features, max_ngram), hashed))
    )

    sizes = (
        F.sum("count").alias("total"),
        F.min("count").alias("least"),
        count("*").alias("size"),
    )
    totals = Lookup(features.groupBy(LANG, "order").agg(*sizes), [LANG, "order"])
    summary = totals.rows.collect()
    languages = tuple(sorted({row[LANG] for row in summary}))
    unknown_frequency = (
        min([min_frequency, *(row.least / row.total for row in summary)]) / 10
    )
    frequency = col("count") / col("total")
    entries = totals.attach(features, "inner").select(
        LANG,
        "order",
        "feature",
        frequency.alias("frequency"),
        log10(frequency / unknown_frequency).alias("gain"),
    )
    if sum(row.size for row in summary) <= max_entries:
        return _build_model(entries.toArrow(), languages, max_ngram)
    frequent = _frequent_words(entries, min_frequency, max_entries)
    return replace(_build_model(frequent, languages, max_ngram), stored=entries)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, and its `score`: its share of the languages' likelihoods of a mean word.

    A text that is null or has no letter is `und` with score 0, as is every text if the model has
    no language. Ties go to the first language by name.
    """
    return unpack_rows(
        _with_language_predictions(docs, model),
        lang_pred=col("lang_pred"),
        score=col("score"),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """The rows, unchanged, whose language is determined with at least `min_score`."""
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return unpack_rows(_with_language_predictions(docs, model).where(is_known))


def _with_language_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The packed rows, with `lang_pred` and `score`."""
    identifier = partial(_LanguageIdentifier, replace(model, stored=None))
    if model.stored is None:
        found = map_texts(identifier, "lang_pred string, score double")
        return pack_rows(docs, found=found).select("*", "found.*")

    # With the id in it, the digest spreads the copies of a text over many tasks.
    digest = xxhash64(*{DOC_ID}.intersection(docs.columns), sanitized_text())
    tally = map_texts(
        lambda: identifier().tally,
        "n_words long, has_letter boolean, sums array<double>, rare array<string>",
    )
    tallies = docs.select(digest.alias(DIGEST), tally.alias("tally")).select(
        DIGEST, "tally.*"
    )
    verdicts = Lookup(
        _predict_from_gains(materialize(tallies), model), [DIGEST], store=materialize
    )
    return verdicts.attach_to_wide(pack_rows(docs, digest=digest))


def _predict_from_gains(tallies: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the gains of each text's rare words to those of its frequent ones, and choose.

    Repeated rows multiply gains and number of words alike, which leaves the mean as it is.
    """
    gains = [f"gain_{number}" for number in range(len(model.languages))]
    rare = tallies.select(DIGEST, explode("rare").alias(TEXT))
    rare = rare.withColumn("word", xxhash64(TEXT))
    known = _word_gains(materialize(rare.select("word", TEXT).distinct()), model, gains)
    of_rare = Lookup(known, ["word"], at_most=known.count()).attach(
        rare.drop(TEXT), "inner"
    )
    sums = (
        _quantize_gain(col("sums")[number]).alias(gain)
        for number, gain in enumerate(gains)
    )
    n_words = greatest(F.sum("n_words"), lit(1))
    texts = (
        tallies.select(DIGEST, "n_words", "has_letter", *sums)
        .unionByName(of_rare, allowMissingColumns=True)
        .groupBy(DIGEST)
        .agg(
            F.max("has_letter").alias("has_letter"),
            array(*(F.pow(10.0, F.sum(gain) / n_words) for gain in gains)).alias(
                "likelihoods"
            ),
        )
    )
    best = array_max("likelihoods")
    has_letter = col("has_letter")
    name = lit(list(model.languages))[array_position("likelihoods", best) - 1]
    score = best / aggregate(
        "likelihoods", lit(0.0), lambda total, share: total + share
    )
    return texts.select(
        DIGEST,
        when(has_letter, name).otherwise(UNDETERMINED).alias("lang_pred"),
        when(has_letter, score).otherwise(0.0).alias("score"),
    )


def _word_gains(words: DataFrame, model: LanguageModel, gains: list[str]) -> DataFrame:
    """The `gains` of each word, one per language, from the first order that knows any of it."""
    by_language = [
        F.sum(
            when(col(LANG) == name, _quantize_gain(col("gain"))).otherwise(0.0)
        ).alias(gain)
        for name, gain in zip(model.languages, gains)
    ]
    means = [_quantize_gain(avg(gain)).alias(gain) for gain in gains]
    found = []
    for order in (_WORD_ORDER, *range(len(model.tables) - 1, _WORD_ORDER, -1)):
        features = materialize(
            words.select("word", _word_feature_hashes(order).alias("features"))
        )
        entries = (
            model.stored.where(col("order") == order)
            .groupBy("feature")
            .agg(*by_language)
        )
        known = Lookup(entries, ["feature"], store=materialize).attach(
            features.select("word", explode("features").alias("feature")), "inner"
        )
        found.append(materialize(known.groupBy("word").agg(*means)))
        words = materialize(words.join(found[-1], "word", "left_anti"))
        if words.isEmpty():
            break
    return reduce(DataFrame.union, found)


def _word_feature_hashes(order: int) -> Column:
    """The hashes of the features of a text that is a single word."""

    def listed(words: pa.Array) -> pa.Array:
        features = _feature_hashes(utf8_bytes(words), order)
        return make_list_array(features.values.view(np.int64), features.offsets)

    return map_texts(lambda: listed, "array<long>")


def _quantize_gain(gain: Column) -> Column:
    return rint(gain / _GAIN_STEP) * _GAIN_STEP


def _classify_letter(char: str) -> int:
    return LETTER if unicodedata.category(char)[0] in "LM" else GAP


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    alphabet = CharClassifier(_classify_letter)
    for batch in batches:
        for block in block_slices(batch[TEXT], block_bytes=_COUNTING_BLOCK_BYTES):
            labels = batch[LANG][block].dictionary_encode()
            words = alphabet.words(pc.utf8_lower(batch[TEXT][block]))
            languages = np.repeat(labels.indices.to_numpy(), np.diff(words.offsets))
            examples, numbers = distinct(salt_hashes(words.hashes().values, languages))
            yield pa.record_batch(
                {
                    LANG: labels.dictionary.take(languages[examples]),
                    "word": as_strings(words.spellings(examples)).cast(
                        batch[TEXT].type
                    ),
                    "count": np.bincount(numbers),
                }
            )


def _count_features(
    max_ngram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass each distinct word's count on to its own hash, and to the hashes of its n-grams."""
    for batch in batches:
        for block in block_slices(batch["word"], block_bytes=_COUNTING_BLOCK_BYTES):
            labels = batch[LANG][block].dictionary_encode()
            words = utf8_bytes(batch["word"][block])
            for order in range(max_ngram + 1):
                features = _feature_hashes(words, order)
                languages = np.repeat(labels.indices.to_numpy(), features.sizes())
                counts = np.repeat(batch["count"][block].to_numpy(), features.sizes())
                examples, numbers = distinct(salt_hashes(features.values, languages))
                yield pa.record_batch(
                    {
                        LANG: labels.dictionary.take(languages[examples]),
                        "order": np.full(len(examples), order, np.int32),
                        "feature": features.values[examples].view(np.int64),
                        "count": np.bincount(numbers, counts).astype(np.int64),
                    }
                )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*counts.drop("count").columns).agg(
        F.sum("count").alias("count")
    )


def _frequent_words(
    entries: DataFrame, min_frequency: float, max_entries: int
) -> pa.Table:
    """The entries of the most frequent words. A word comes with all of its languages, or none."""
    words = entries.where(col("order") == _WORD_ORDER)
    frequent = words.where(col("frequency") >= min_frequency)
    peaks = Lookup(
        frequent.groupBy("feature").agg(F.max("frequency").alias("peak")), ["feature"]
    )
    ranked = peaks.attach(words, "inner").orderBy(desc("peak"), "feature")
    top = ranked.limit(max_entries + 1).toArrow()
    return (
        top
        if len(top) <= max_entries
        else top.filter(pc.field("feature") != top["feature"][-1])
    )


def _build_model(
    entries: pa.Table, known_languages: tuple[str, ...], max_ngram: int
) -> LanguageModel:
    names = pa.array(known_languages, entries[LANG].type)
    tables = []
    for order in range(max_ngram + 1):
        rows = entries.filter(pc.field("order") == order)
        hashes = rows["feature"].to_numpy().view(np.uint64)
        known, sizes = np.unique(hashes, return_counts=True)
        by_hash = np.argsort(hashes)
        languages = pc.index_in(rows[LANG], names).to_numpy()[by_hash]
        gains = rows["gain"].to_numpy()[by_hash]
        tables.append(FeatureTable(known, sizes_to_offsets(sizes), languages, gains))
    return LanguageModel(known_languages, tuple(tables))


class _LanguageIdentifier:
    """Scores a block of texts. Each distinct word of the block is looked up once."""

    def __init__(self, model: LanguageModel):
        self._tables = model.tables
        self._alphabet = CharClassifier(_classify_letter)
        self._names = np.array(model.languages or [UNDETERMINED], object)
        self._is_trained = bool(model.languages)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = self._alphabet.words(pc.utf8_lower(texts))
        hashes = words.hashes()
        examples, numbers = distinct(hashes.values)
        one_each = Ragged(hashes.values[examples], np.arange(len(examples) + 1))
        gains, unseen = self._mean_gains(_WORD_ORDER, one_each)
        for order in range(len(self._tables) - 1, _WORD_ORDER, -1):
            ngrams = _feature_hashes(words.spellings(examples[unseen]), order)
            gains[unseen], still_unseen = self._mean_gains(order, ngrams)
            unseen = unseen[still_unseen]

        owners = hashes.owners()
        sums = [
            np.bincount(owners, language[numbers], len(texts)) for language in gains.T
        ]
        likelihoods = 10 ** (np.array(sums) / np.maximum(hashes.sizes(), 1))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_determined = has_letter & self._is_trained
        names = np.where(
            is_determined, self._names[likelihoods.argmax(axis=0)], UNDETERMINED
        )
        scores = is_determined * likelihoods.max(axis=0) / likelihoods.sum(axis=0)
        return make_struct_array(lang_pred=pa.array(names, pa.string()), score=scores)

    def tally(self, texts: pa.Array) -> pa.Array:
        """Per text, the `sums` of gains of the words in the table, and the `rare` other words."""
        words = self._alphabet.words(pc.utf8_lower(texts))
        hashes = words.hashes()
        examples, numbers = distinct(hashes.values)
        one_each = Ragged(hashes.values[examples], np.arange(len(examples) + 1))
        gains, unseen = self._mean_gains(_WORD_ORDER, one_each)
        owners = hashes.owners()
        rare = np.flatnonzero(np.isin(numbers, unseen))
        sums = [
            np.bincount(owners, language[numbers], len(texts)) for language in gains.T
        ]
        return make_struct_array(
            n_words=hashes.sizes(),
            has_letter=pc.match_substring_regex(texts, r"\pL"),
            sums=make_list_array(
                np.array(sums, float).T.ravel(), np.arange(len(texts) + 1) * len(sums)
            ),
            rare=make_list_array(
                as_strings(words.spellings(rare)).cast(texts.type),
                np.searchsorted(rare, words.offsets),
            ),
        )

    def _mean_gains(self, order: int, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """By word and language, the mean gain of its known features; and the words with none."""
        table = self._tables[order]
        width = len(self._names)
        examples, numbers = distinct(words.values)
        features = find_sorted(table.hashes, words.values[examples])[numbers]
        owners = words.owners()[features >= 0]
        features = features[features >= 0]
        sizes = table.offsets[features + 1] - table.offsets[features]
        entries = concat_ranges(table.offsets[features], sizes)
        cells = np.repeat(owners, sizes) * width + table.languages[entries]
        sums = np.bincount(cells, table.gains[entries], len(words) * width).reshape(
            -1, width
        )
        known = np.bincount(owners, minlength=len(words))
        return sums / np.maximum(known, 1)[:, None], np.flatnonzero(known == 0)


def _feature_hashes(words: Ragged, order: int) -> Ragged:
    """For each word's bytes, its own hash, or those of its n-grams with a space on either side."""
    if order == _WORD_ORDER:
        hashes = hash_spans(words.values, words.offsets[:-1], words.offsets[1:])
        return Ragged(hashes, np.arange(len(words) + 1))
    padded = np.insert(words.values, words.offsets, ord(" "))
    chars = np.append(np.flatnonzero(padded & 0xC0 != 0x80), len(padded))
    spaces = np.searchsorted(chars, words.offsets + np.arange(len(words) + 1))
    counts = np.maximum(np.diff(spaces) + 2 - order, 0)
    firsts = concat_ranges(spaces[:-1], counts)
    return Ragged(
        hash_spans(padded, chars[firsts], chars[firsts + order]),
        sizes_to_offsets(counts),
    )
