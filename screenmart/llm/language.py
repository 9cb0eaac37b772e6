"""Language identification using bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its n-grams. The filters are interleaved, with one bit per language in every slot,
so a few lookups and a bitwise AND yield the mask of all languages containing an n-gram. The predicted language is the
one with the most hits after correcting for its filter's expected false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenmart.execution import collect_summary, checkpoint_df, create_summary_df
from screenmart.llm import arrays
from screenmart.llm.corpus import document_id, document_text
from screenmart.llm.tasks import Columns, map_chunks, map_groups, apply_text_udf

UNDETERMINED = "und"
# The filters use 2 MB per eight languages. Training fails if this limit is exceeded.
MAX_LANGUAGES = 256

_NGRAM_SIZES = np.array([3, 4, 5])
_SLOT_BITS = 21
_NUM_HASHES = 3
_COUNT_CHUNK_BYTES = 16 << 20


@dataclass(frozen=True)
class _Grams:
    """The n-grams of a batch's distinct words, with a mapping from each text to its words.

    Words are deduplicated within each text so that a repeated word or line cannot dominate the score.
    """

    grams: np.ndarray
    gram_bounds: np.ndarray
    words: np.ndarray
    word_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Grams":
        """Extract UTF-8 byte n-grams from each word's lowercased letters, padded with a space on both sides."""
        words, word_offsets = arrays.split_words(texts)
        word_ids, vocabulary = arrays.numbered(words)
        text_word_keys = np.sort(arrays.parent_indices(word_offsets) << 32 | word_ids)
        text_word_keys = text_word_keys[np.diff(text_word_keys, prepend=-1) > 0]

        letters = pc.replace_substring_regex(
            pc.utf8_lower(vocabulary.cast(pa.string())), r"[^\pL\pM]+", ""
        )
        data, byte_offsets = arrays.flatten_bytes(
            pc.binary_join_element_wise("", letters, "", " ")
        )
        counts = np.maximum(np.diff(byte_offsets)[:, None] - _NGRAM_SIZES + 1, 0)
        starts = arrays.ranges(
            np.repeat(byte_offsets[:-1], len(_NGRAM_SIZES)), counts.ravel()
        )
        masks = np.repeat(
            np.tile((1 << 8 * _NGRAM_SIZES) - 1, len(vocabulary)), counts.ravel()
        )
        return cls(
            grams=arrays.sliding_uint64(data)[starts].view(np.int64) & masks,
            gram_bounds=arrays.lengths_to_offsets(counts.sum(axis=1)),
            words=text_word_keys & 0xFFFFFFFF,
            word_bounds=np.searchsorted(
                text_word_keys >> 32, np.arange(len(texts) + 1)
            ),
        )

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Count the flagged n-grams in each text."""
        return arrays.segment_sums(
            arrays.segment_sums(flags, self.gram_bounds)[self.words], self.word_bounds
        )


def _slots(ngrams: np.ndarray) -> list[np.ndarray]:
    hashes = arrays.splitmix64(ngrams).view(np.int64)
    return [
        hashes >> probe * _SLOT_BITS & (1 << _SLOT_BITS) - 1
        for probe in range(_NUM_HASHES)
    ]


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, with languages in descending order of training data size.

    Language ``i`` uses bit ``i % 8`` of every slot in ``planes[i // 8]``.
    """

    languages: Sequence[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, texts: pa.Array) -> Columns:
        """Predict each text's language, scored by its n-gram hit rate corrected for false positives."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        ngrams = _Grams.of(texts)
        slots = _slots(ngrams.grams)
        masks = [
            reduce(np.bitwise_and, (plane[slot] for slot in slots))
            for plane in self.planes
        ]
        hits = np.column_stack(
            [
                ngrams.per_text(masks[i // 8] >> i % 8 & 1)
                for i in range(len(self.languages))
            ]
        )
        hit_rates = (
            hits
            / np.maximum(ngrams.per_text(np.ones(len(ngrams.grams), bool)), 1)[:, None]
        )
        scores = np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )

        has_letter = pc.match_substring_regex(texts, r"\pL")
        return {
            "lang_pred": pc.if_else(
                has_letter,
                pa.array(self.languages).take(scores.argmax(axis=1)),
                UNDETERMINED,
            ),
            "score": pc.if_else(has_letter, scores.max(axis=1), 0.0),
        }


def _sum_by_ngram(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ngram_ids, distinct_ngrams = arrays.numbered(pa.array(ngrams))
    return distinct_ngrams.to_numpy(), np.bincount(ngram_ids, counts).astype(np.int64)


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    partials = []
    for chunk in arrays.chunk_slices(texts):
        ngrams = _Grams.of(texts[chunk])
        partials.append(
            _sum_by_ngram(
                ngrams.grams,
                np.repeat(np.bincount(ngrams.words), np.diff(ngrams.gram_bounds)),
            )
        )
    return _sum_by_ngram(*map(np.concatenate, zip(*partials)))


def _count_ngrams_by_language(batch: pa.RecordBatch) -> Columns:
    language_ids, languages = arrays.numbered(batch["lang"])
    ngrams, counts = zip(
        *(
            _count_ngrams(batch["text"].filter(language_ids == i))
            for i in range(len(languages))
        )
    )
    ngram_language_ids = np.repeat(
        np.arange(len(languages)), [len(part) for part in ngrams]
    )
    return {
        "lang": languages.take(ngram_language_ids),
        "gram": np.concatenate(ngrams),
        "n": np.concatenate(counts),
    }


def _build_bloom_filter(members: pa.RecordBatch) -> Columns:
    bits = np.zeros(1 << _SLOT_BITS, bool)
    bits[np.concatenate(_slots(members["gram"].to_numpy()))] = True
    return {"lang": members["lang"][:1], "bits": [np.packbits(bits).tobytes()]}


def train_language_filters(
    docs: DataFrame, min_rate: float = 2e-6, min_relative_rate: float = 0.25
) -> LanguageFilters:
    """Train the filters on documents with a non-null ``lang``. Languages whose texts have no letters are skipped.

    A filter includes only n-grams with a relative frequency of at least ``min_rate`` in its language, which bounds
    its fill ratio at any corpus size. That frequency must also be at least ``min_relative_rate`` times the n-gram's
    highest frequency in any language. Otherwise, quotations and boilerplate would eventually add every common n-gram
    to every filter.
    """
    labelled = docs.select(F.col("lang").cast("string"), document_text()).filter(
        F.col("lang").isNotNull()
    )
    partial_counts = map_chunks(
        labelled,
        _count_ngrams_by_language,
        "lang string, gram bigint, n bigint",
        "text",
        _COUNT_CHUNK_BYTES,
    )
    counts = checkpoint_df(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = dict(
        collect_summary(counts.groupBy("lang").agg(F.sum("n")), MAX_LANGUAGES)
    )
    languages = sorted(totals, key=lambda language: (-totals[language], language))

    totals_df = F.broadcast(
        create_summary_df(
            docs.sparkSession, totals.items(), "lang string, total bigint"
        )
    )
    rates = counts.join(totals_df, "lang").withColumn(
        "rate", F.col("n") / F.col("total")
    )
    threshold = F.greatest(
        F.lit(min_rate),
        min_relative_rate * F.max("rate").over(Window.partitionBy("gram")),
    )
    members = (
        rates.withColumn("floor", threshold)
        .filter(F.col("rate") >= F.col("floor"))
        .select("lang", "gram")
    )

    planes = np.zeros((-(-len(languages) // 8), 1 << _SLOT_BITS), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for language, packed in map_groups(
        members, "lang", _build_bloom_filter, "lang string, bits binary"
    ).collect():
        index = languages.index(language)
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        planes[index // 8] |= bits << index % 8
        fill_ratios[index] = bits.mean()
    return LanguageFilters(languages, planes, fill_ratios**_NUM_HASHES)


def _predict_language(spark: SparkSession, filters: LanguageFilters) -> Column:
    filters_bc = spark.sparkContext.broadcast(filters)
    return apply_text_udf(
        spark,
        lambda texts: filters_bc.value.identify(texts),
        "lang_pred string, score double",
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``lang_pred`` and a ``score`` from 0 to 1 for each row, using only its text. Requires no shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if no language was trained. Ties
    are broken by largest training data size, then by language name.
    """
    prediction = _predict_language(docs.sparkSession, filters)
    return docs.select(document_id(), prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def filter_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Keep rows that score at least ``min_score`` for a trained language. Return no rows if none was trained."""
    prediction = _predict_language(docs.sparkSession, filters)
    return docs.filter(
        F.when(prediction["lang_pred"] != UNDETERMINED, prediction["score"])
        >= min_score
    )
