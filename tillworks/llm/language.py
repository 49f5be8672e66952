"""Word-level and document-level language identification, with support for code-switching.

A conditional random field (`crf`) labels each word. Corpora only have document-level labels, so the
CRF is trained on synthetic code-switched text, built by concatenating passages in random order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    desc,
    explode,
    when,
    xxhash64,
)

from tillworks.llm.arrays import (
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tillworks.llm.corpus import join_by_id, sample_per_group
from tillworks.llm.crf import LinearChainCRF, Features, Sequences, fit_crf
from tillworks.llm.tasks import SLICE_BYTES, Columns, map_texts, make_text_udf
from tillworks.llm.words import Words
from tillworks.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

DOCUMENTS_PER_LANGUAGE = 1000
PASSAGES_PER_LANGUAGE = 2000
MAX_LEXICON_WORDS = 50_000

MEAN_PASSAGE_WORDS = 24
PASSAGES_PER_SEQUENCE = 3
PASSAGES_PER_BATCH = 384

# Minimum count for a lexicon word, and the share of that count a language needs to be listed.
MIN_LEXICON_COUNT = 3
MIN_LEXICON_SHARE = 0.1

PREDICTION_SCHEMA = (
    "lang string, score double, n_words long, "
    "segments array<struct<lang string, first_word long, n_words long>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Frequent words, each with a hash of the set of languages that use it."""

    words: pa.Array
    entries: np.ndarray

    def sequences(self, words: Words) -> Sequences:
        entries = np.append(self.entries, 0)[words.places_in(self.words)]
        return Sequences(
            Features.of(words.vocabulary, entries), words.codes, words.offsets
        )


@dataclass(frozen=True)
class LanguageTagger:
    """A trained language tagger. `languages` lists the labels of the CRF `chain` in order."""

    languages: list[str]
    lexicon: Lexicon
    chain: LinearChainCRF

    def tag(self, texts: pa.Array) -> Columns:
        """Predict the language of each text, returning the columns of PREDICTION_SCHEMA."""
        words = Words.of_letters(texts)
        lengths = np.diff(words.offsets)
        row_indices = offsets_to_row_indices(words.offsets)
        if not self.languages or not len(row_indices):
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                lengths,
                [[]] * len(texts),
            )
        names = pa.array([*self.languages, UNDETERMINED])
        marginals = self.chain.marginals(self.lexicon.sequences(words))
        expected_counts = np.array(
            [np.bincount(row_indices, probs, len(texts)) for probs in marginals.T]
        )
        doc_labels = np.where(
            lengths > 0, expected_counts.argmax(axis=0), len(self.languages)
        )
        scores = np.minimum(expected_counts.max(axis=0) / np.maximum(lengths, 1), 1)

        word_labels = marginals.argmax(axis=1)
        starts = np.flatnonzero(
            np.diff(row_indices * len(names) + word_labels, prepend=-1)
        )
        segments = pa.StructArray.from_arrays(
            [
                names.take(word_labels[starts]),
                starts - words.offsets[row_indices[starts]],
                np.diff(starts, append=len(word_labels)),
            ],
            ["lang", "first_word", "n_words"],
        )
        segments_by_text = to_list_array(
            segments, np.searchsorted(starts, words.offsets)
        )
        return names.take(doc_labels), scores, lengths, segments_by_text


def fit_language_tagger(
    docs: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    passages_per_language: int = PASSAGES_PER_LANGUAGE,
    max_lexicon_words: int = MAX_LEXICON_WORDS,
) -> LanguageTagger:
    """Fit a tagger on the rows where doc_id, text and lang are all non-null.

    The lexicon is built from up to `documents_per_language` full documents, sampled by hash. The
    CRF is fitted on up to `passages_per_language` passages from anywhere in those documents.
    Languages with no words in the sample are skipped. If none remain, every text is UNDETERMINED.
    """
    labeled = docs.select("doc_id", "text", "lang").dropna()
    with scratch_scope():
        sampled_ids = sample_per_group(
            labeled.drop("text"), "lang", documents_per_language
        )
        sample = join_by_id(
            labeled, sampled_ids.select("doc_id").distinct(), "left_semi"
        )
        passages = materialize(
            map_texts(sample, _split_passages, "lang string, words array<string>")
        )
        lexicon = _build_lexicon(passages, max_lexicon_words)
        sampled_passages = sample_per_group(
            passages, "lang", passages_per_language
        ).toArrow()

    languages = sorted(sampled_passages["lang"].unique().to_pylist())
    batches = (
        sampled_passages.sort_by("draw").combine_chunks().to_batches(PASSAGES_PER_BATCH)
    )
    training_data = [
        _build_training_sequences(batch, lexicon, languages)
        for batch in batches
        if len(batch)
    ]
    return LanguageTagger(languages, lexicon, fit_crf(training_data, len(languages)))


def identify_language(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add a `language` struct column with the fields `lang`, `score`, `n_words` and `segments`.

    Words are runs of letters, and each full text is tagged as one sequence. A segment is a run of
    words with the same most likely language. `lang` is the language with the largest expected share
    of words, and `score` is that share. Ties are broken alphabetically. A text that is null or has
    no letters is UNDETERMINED with a score of 0. Each row is labeled independently, using only its
    text. An existing `language` column is replaced, and other columns are preserved.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    # Memory scales with words times languages, so use smaller slices when there are many languages.
    slice_bytes = SLICE_BYTES // (len(tagger.languages) // 8 + 1)
    tag_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_tagger.value.tag(texts),
        PREDICTION_SCHEMA,
        slice_bytes,
    )
    return docs.withColumn("language", tag_udf("text"))


def _split_passages(rows: pa.RecordBatch) -> Columns:
    """Split texts into passages at pseudo-random word boundaries that depend only on the text."""
    words = Words.of_letters(rows["text"])
    row_indices = offsets_to_row_indices(words.offsets)
    positions = np.arange(len(row_indices)) - words.offsets[row_indices]
    hashes = splitmix64(positions + (np.diff(words.offsets)[row_indices] << 32))
    starts = np.flatnonzero(
        (positions == 0) | (hashes % np.uint64(MEAN_PASSAGE_WORDS) == 0)
    )
    passages = to_list_array(
        words.vocabulary.take(words.codes), np.append(starts, len(row_indices))
    )
    return rows["lang"].take(row_indices[starts]), passages


def _build_lexicon(passages: DataFrame, max_words: int) -> Lexicon:
    word_count = F.sum("count").over(Window.partitionBy("word"))
    meets_min_share = col("count") >= MIN_LEXICON_SHARE * col("uses")
    languages = collect_set(when(meets_min_share, col("lang")))
    table = (
        passages.select("lang", explode("words").alias("word"))
        .groupBy("word", "lang")
        .count()
        .withColumn("uses", word_count)
        .filter(col("uses") >= MIN_LEXICON_COUNT)
        .groupBy("word", "uses")
        .agg(xxhash64(array_sort(languages)).alias("entry"))
        .orderBy(desc("uses"), "word")
        .limit(max_words)
        .toArrow()
    )
    return Lexicon(table["word"].combine_chunks(), table["entry"].to_numpy())


def _build_training_sequences(
    passages: pa.RecordBatch, lexicon: Lexicon, languages: list[str]
) -> tuple[Sequences, np.ndarray]:
    """Concatenate passages into sequences and label each word with its passage's language."""
    lengths = pc.list_value_length(passages["words"]).to_numpy()
    encoded = passages["words"].flatten().dictionary_encode()
    offsets = np.append(
        lengths_to_offsets(lengths)[:-1:PASSAGES_PER_SEQUENCE], len(encoded)
    )
    labels = pc.index_in(passages["lang"], pa.array(languages)).to_numpy()
    words = Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)
    return lexicon.sequences(words), np.repeat(labels, lengths)
