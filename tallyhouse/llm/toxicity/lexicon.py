"""Learn a lexicon of toxic words and stems, plus an allowlist of false positives, from all labelled documents."""

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    left,
    length,
    lit,
    log,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.corpus import Batches, chunk_batches, map_batches, map_texts
from tallyhouse.llm.toxicity.automaton import Entry, LexiconAutomaton
from tallyhouse.llm.words import Words, split_words
from tallyhouse.storage.scratch import ScratchSpace

# Common English insults and obscenities that bootstrap the lexicon. Labelled data can override any of them.
SEED_TERMS = tuple(
    "asshole bastard bitch cretin dickhead dumbass fuck fucker fucking idiot idiotic imbecile jackass loser moron"
    " motherfucker scum scumbag shithead slut stupid whore".split()
)
# Benign English words at edit distance 1 from a seed term.
SEED_ALLOWLIST = frozenset(
    "batch birch botch bustard butch idiom laser loner looser lose loses lover lower maroon mormon morton where whole"
    " whorl whose wore".split()
)
# Prior pseudo-counts of toxic and clean documents for each seed term.
_SEED_TOXIC, _SEED_CLEAN = 1.8, 0.2

_MIN_PRECISION = 0.8
_STEM_LENGTHS = range(4, 13)
_MIN_FORMS_PER_STEM = 3
_ALLOWLIST_WORDS_PER_TERM = 64
_MISSPELLED_SHARE = 0.05
_WEIGHT_PER_EDIT = 0.85

_WORD_USAGE_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in ("word", "before", "after")),
        ("label", pa.int32()),
        ("documents", pa.int64()),
    ]
)


def split_obfuscated_words(texts: pa.Array) -> Words:
    """Tokenize texts, keeping the symbols commonly used to mask letters inside a word."""
    return split_words(texts, joiners=b"*@$!")


@dataclass
class Lexicon:
    """Toxic terms, each with a match weight and a fuzzy-match confidence, plus an allowlist of benign words."""

    entries: list[Entry]
    weights: list[float]
    trust: list[float]
    ordinary_words: frozenset[str]

    @cached_property
    def _automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(self.entries)

    def weight_of(self, word: str) -> float:
        """Return the word's toxicity weight, from 0 (benign) to 1."""
        match = self._automaton.match(word)
        if match is None or word in self.ordinary_words:
            return 0.0
        if not match.edits:
            return self.weights[match.entry]
        confidence = (
            0.0
            if self.entries[match.entry].is_rhyme_of(word)
            else self.trust[match.entry]
        )
        return self.weights[match.entry] * confidence * _WEIGHT_PER_EDIT**match.edits


def count_word_usage(examples: DataFrame) -> DataFrame:
    """Count `documents` per `word` and `label`, splitting toxic counts by the `context` of the first occurrence."""
    word_usage = map_batches(
        examples.select("text", "label"), _count_batch_word_usage, _WORD_USAGE_SCHEMA
    )
    grouped = word_usage.groupBy(
        "word", "label", xxhash64("before", "after").alias("context")
    )
    return grouped.agg(F.sum("documents").alias("documents"))


def learn_lexicon(
    word_usage: DataFrame, seed_terms: Sequence[str], max_terms: int | None = None
) -> Lexicon:
    """Build a lexicon from the seed terms and the words and stems that predict toxic documents.

    `word_usage` is the output of `count_word_usage`. If set, `max_terms` caps the number of learned terms.
    """
    with ScratchSpace(word_usage.sparkSession) as scratch:
        word_counts = scratch.table(_document_frequencies(word_usage))
        entry_counts = {
            Entry(term.lower()): (_SEED_TOXIC, _SEED_CLEAN) for term in seed_terms
        }
        for row in word_counts.filter(
            col("word").isin([entry.text for entry in entry_counts])
        ).collect():
            entry_counts[Entry(row.word)] = (
                row.toxic + _SEED_TOXIC,
                row.clean + _SEED_CLEAN,
            )
        for row in _limit_terms(_select_discriminative_terms(word_counts), max_terms):
            entry_counts.setdefault(
                Entry(row.term, row.is_stem), (row.toxic, row.clean + 1)
            )
        false_positives = _find_false_positive_words(word_counts, list(entry_counts))

    expected_false_hits = {row.entry: row.doubt for row in false_positives}
    allowlists = [row.words for row in false_positives]
    misspellings = [1 + _MISSPELLED_SHARE * toxic for toxic, _ in entry_counts.values()]
    return Lexicon(
        entries=list(entry_counts),
        weights=[toxic / (toxic + clean) for toxic, clean in entry_counts.values()],
        trust=[
            expected / (expected + expected_false_hits.get(i, 0))
            for i, expected in enumerate(misspellings)
        ],
        ordinary_words=SEED_ALLOWLIST.difference(
            entry.text for entry in entry_counts
        ).union(*allowlists),
    )


def _count_batch_word_usage(batches: Batches) -> Iterator[dict]:
    for batch in chunk_batches(batches):
        for label in (0, 1):
            words = split_obfuscated_words(
                batch["text"].filter(batch["label"].to_numpy() == label)
            )
            doc_indices = words.owners()
            _, first_pos = np.unique(
                doc_indices * len(words.vocabulary) + words.codes, return_index=True
            )
            if label:
                prev_pos = np.maximum(
                    first_pos - 1, words.bounds[doc_indices[first_pos]]
                )
                next_pos = np.minimum(
                    first_pos + 1, words.bounds[doc_indices[first_pos] + 1] - 1
                )
                columns = [
                    words.vocabulary.take(words.codes[pos])
                    for pos in (first_pos, prev_pos, next_pos)
                ]
                doc_counts = np.ones(len(first_pos), np.int64)
            else:
                columns = [words.vocabulary, *[pa.nulls(len(words.vocabulary))] * 2]
                doc_counts = np.bincount(words.codes[first_pos])
            yield dict(
                zip(
                    _WORD_USAGE_SCHEMA.names,
                    [*columns, np.full(len(doc_counts), label), doc_counts],
                )
            )


def _document_frequencies(word_usage: DataFrame) -> DataFrame:
    """Count `clean` and `toxic` documents per word. Toxic documents that share a context count once."""
    by_context = word_usage.groupBy("word", "label", "context").agg(
        F.sum("documents").alias("documents")
    )
    clean = F.sum(when(col("label") == 0, col("documents")))
    counts = {"toxic": count_if(col("label") == 1), "clean": clean}
    return by_context.groupBy("word").agg(
        *(zeroifnull(n).cast("long").alias(name) for name, n in counts.items())
    )


def _select_discriminative_terms(word_counts: DataFrame) -> list[Row]:
    """Return high-precision terms whose log-likelihood ratio exceeds the chance maximum for their frequency."""
    vocab_size, total_toxic, total_clean = word_counts.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not total_toxic or not total_clean:
        return []
    base_rate = total_toxic / (total_toxic + total_clean)

    prefixes = array(
        *(
            when(length("word") >= size, left("word", lit(size)))
            for size in _STEM_LENGTHS
        )
    )
    forms = word_counts.select(
        explode(array_compact(prefixes)).alias("term"), "word", "toxic", "clean"
    )
    toxic_form = when(col("toxic") > 0, col("word"))
    next_letter = F.ascii(toxic_form.substr(length("term") + 1, lit(1)))
    stems = forms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        (
            (count(toxic_form) >= _MIN_FORMS_PER_STEM)
            & (F.min(next_letter) < F.max(next_letter))
        ).alias("is_stem"),
    )
    terms = stems.filter("is_stem").unionByName(
        word_counts.selectExpr("word as term", "toxic", "clean", "false as is_stem")
    )

    support = col("toxic") + col("clean")
    priors = {"toxic": base_rate, "clean": 1 - base_rate}
    log_ratio = sum(
        zeroifnull(col(name) * log(col(name) / (support * prior)))
        for name, prior in priors.items()
    )
    # By Zipf's law, about one word in n occurs at least n times.
    chance_threshold = log(greatest(vocab_size / support, lit(20.0)))
    is_precise = col("toxic") >= max(_MIN_PRECISION, base_rate) * support
    significant_terms = terms.filter(is_precise & (log_ratio > chance_threshold))
    scored_terms = significant_terms.withColumn("log_ratio", log_ratio).collect()
    return sorted(scored_terms, key=lambda row: (-row.log_ratio, row.term, row.is_stem))


def _limit_terms(terms: list[Row], max_terms: int | None) -> list[Row]:
    """Keep at most `max_terms` terms, warning if any are dropped.

    Terms covered by a stem are dropped first, since they add only their own weights and fuzzy matches.
    """
    if max_terms is None or len(terms) <= max_terms:
        return terms
    stems = {row.term for row in terms if row.is_stem}

    def is_covered(row: Row) -> bool:
        return any(
            row.term[:size] in stems
            for size in _STEM_LENGTHS
            if size < len(row.term) or not row.is_stem
        )

    ranked = sorted(terms, key=is_covered)
    uncovered_count = sum(not is_covered(row) for row in ranked[max_terms:])
    message = f"max_terms={max_terms} leaves out {len(terms) - max_terms} terms, of which no stem covers {uncovered_count}."
    warnings.warn(message, stacklevel=3)
    return ranked[:max_terms]


def _find_false_positive_words(
    word_counts: DataFrame, entries: list[Entry]
) -> list[Row]:
    """Return each entry's most frequent clean matches (`words`) and expected remaining false positives (`doubt`)."""
    automaton = LexiconAutomaton(entries)

    def match_entries(chunk: pa.Array) -> pa.Array:
        return pa.array(
            [
                match and match.entry
                for match in map(automaton.match, chunk.to_pylist())
            ],
            pa.int32(),
        )

    is_term = col("word").isin([entry.text for entry in entries if not entry.is_stem])
    benign = word_counts.filter((col("clean") > col("toxic")) & ~is_term)
    matched = benign.withColumn(
        "entry", map_texts(col("word"), match_entries, "int")
    ).filter("entry is not null")
    rank = row_number().over(Window.partitionBy("entry").orderBy(desc("clean"), "word"))
    ranked = matched.withColumn("is_listed", rank <= _ALLOWLIST_WORDS_PER_TERM)
    # Use words seen once to estimate the frequency of unseen words, as in Good-Turing estimation.
    expected_false_hits = expr("sum(if(is_listed and clean > 1, 0, clean)) as doubt")
    return (
        ranked.groupBy("entry")
        .agg(
            expr("collect_list(if(is_listed, word, null)) as words"),
            expected_false_hits,
        )
        .collect()
    )
