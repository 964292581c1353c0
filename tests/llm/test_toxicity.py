"""Toxicity classifier tests. The insults and their misspellings are synthetic test data."""

import zlib
from itertools import product

import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.toxicity.automaton import Entry, LexiconAutomaton, Match
from tallyhouse.llm.toxicity.classifier import (
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tallyhouse.llm.words import split_words
from tallyhouse.operators.frames import create_small_df
from tests.comparing import rows_of, column_values
from tests.llm.corpora import documents, random_text, with_clashing_columns, words


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


def fit_model(spark, rows: list[tuple[str, int]], **options):
    texts, labels = (list(enumerate(column)) for column in zip(*rows))
    return fit_toxicity_model(
        documents(spark, texts), make_labels_df(spark, labels), **options
    )


def score_texts(spark, model, *texts: str | None) -> list[float]:
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), model)
    return [score for _, score in rows_of(scored_df, "doc_id", "score")]


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_toxicity_model(documents(spark, []), make_labels_df(spark, []))


def test_split_words_splits_on_punctuation_and_document_boundaries():
    tokens = split_words(pa.array(["", "Ab«ÇÉ»—d*e!", "f", "*g、h"]), joiners=b"*!")
    assert tokens.vocabulary.take(tokens.codes).to_pylist() == [
        "ab",
        "çé",
        "d*e",
        "f",
        "g",
        "h",
    ]
    assert tokens.bounds.tolist() == [0, 0, 3, 4, 6]


def test_automaton_matches_nearest_term_within_edit_tolerance(chance):
    entries = list(
        {
            Entry("".join(chance.choices("abé", k=chance.randint(3, 10)))): None
            for _ in range(30)
        }
    )
    automaton = LexiconAutomaton(entries)
    short_words = (
        "".join(letters)
        for length in range(6)
        for letters in product("abé", repeat=length)
    )
    for word in (
        *short_words,
        *(
            "".join(chance.choices("abéx", (4, 4, 4, 1), k=chance.randint(6, 12)))
            for _ in range(800)
        ),
    ):
        matches = (
            Match(edit_distance(word, entry.text), index)
            for index, entry in enumerate(entries)
        )
        within_tolerance = [
            match
            for match in matches
            if match.edits <= entries[match.entry].tolerance()
        ]
        assert automaton.match(word) == min(within_tolerance, default=None)


def test_automaton_matches_stems_and_leetspeak():
    automaton = LexiconAutomaton([Entry("idiot"), Entry("dumb", is_stem=True)])
    matches = [
        automaton.match(word) for word in ("1d!0t", "id*ot", "dumbest", "dum", "numb")
    ]
    assert matches == [Match(0, 0), Match(1, 0), Match(0, 1), None, None]


def test_untrained_model_distinguishes_abuse_from_quotation(spark, untrained):
    abusive = [
        "You are an idiot.",
        "what an idiott",
        "you 1mbec1le",
        "you f*cking fool",
    ]
    abusive += ['He is 6" tall and you are a moron']
    benign = [
        'She said "you are an idiot" and left.',
        "The word idiot is Greek.",
        "> you moron\nPlease be kind.",
    ]
    benign += [
        "You know where the whole batch went: lower, closer to the shore, in your ditch."
    ]
    benign += ["Er schrieb „Idiot“ darunter.", "You are kind.", "", None]
    scores = score_texts(spark, untrained, *abusive, *benign)
    assert [score >= 0.5 for score in scores] == [True] * len(abusive) + [False] * len(
        benign
    )
    assert scores[-1] == scores[-2] == scores[-3] > 0


def test_learns_toxic_terms_but_not_similar_benign_or_duplicate_only_words(
    scattered, chance
):
    def make_text(*extra_words: str) -> str:
        return " ".join(
            chance.sample(tokens := [*words(chance, 40), *extra_words], len(tokens))
        )

    duplicate_text = make_text("snarfle", "snarfle", "quillwort")
    texts = [
        make_text("snarfle", f"grubnik{suffix}") for suffix in "abcdefghijklmnopqrst"
    ] + [duplicate_text] * 15
    texts += [make_text("scarfle") for _ in range(200)]
    labels = [(doc_id, int(doc_id < 35)) for doc_id in range(len(texts))] * 2 + [
        (None, 1),
        (40, None),
        (41, 1),
    ]
    docs_df = with_clashing_columns(
        documents(scattered, [*enumerate(texts), (None, "snarfle"), (300, None)])
    )
    model = fit_toxicity_model(
        docs_df, with_clashing_columns(make_labels_df(scattered, labels))
    )

    test_texts = [
        make_text(word, word)
        for word in ("snarfle", "snarfl", "grubnikz", "scarfle", "quillwort")
    ]
    long_text = random_text(chance, 500_000) + " snarfle" * 9
    assert [
        round(score) for score in score_texts(scattered, model, *test_texts, long_text)
    ] == [1, 1, 1, 0, 0, 1]
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and column_values(
        filtered_df, "doc_id"
    ) == [*range(35, len(texts)), 300]


@pytest.mark.parametrize(
    ("label", "ending"),
    [(1, ""), (1, " {}"), (0, "")],
    ids=["toxic", "numbered", "clean"],
)
def test_heavily_duplicated_document_does_not_suppress_toxic_term(
    scattered, chance, label, ending
):
    rows = [
        (f"{random_text(chance, 20)} snarfle {random_text(chance, 20)}", 1)
        for _ in range(30)
    ]
    rows += [(random_text(chance, 40), 0) for _ in range(400)]
    duplicate_text = (
        f"{random_text(chance, 20)} snarfle quillwort {random_text(chance, 20)}"
    )
    model = fit_model(
        scattered,
        rows + [(duplicate_text + ending.format(i), label) for i in range(3000)],
    )

    assert (
        model.lexicon.weight_of("snarfle") > 0.9
        and model.lexicon.weight_of("quillwort") == 0
    )
    assert [
        round(score)
        for score in score_texts(scattered, model, "what a snarfle", "what a quillwort")
    ] == [1, 0]


def test_lexicon_keeps_all_predictive_terms(spark, chance):
    insults = ["".join(chance.choices("cjmqswxy", k=8)) for _ in range(2100)]
    rows = [(" ".join(chance.sample(insults, len(insults))), 1) for _ in range(12)]
    lexicon = fit_model(
        spark, rows + [(random_text(chance, 300), 0) for _ in range(400)]
    ).lexicon
    assert len(set(map(Entry, insults)) - set(lexicon.entries)) == 0


def test_max_terms_warns_and_drops_stem_variants_first(spark, chance):
    insults = [f"grubnik{suffix}" for suffix in "abcdef"] * 20 + ["snarfle"] * 10
    rows = [
        (f"{random_text(chance, 10)} {insult} {random_text(chance, 10)}", 1)
        for insult in insults
    ]
    with pytest.warns(UserWarning, match="max_terms=2 leaves out"):
        model = fit_model(
            spark,
            rows + [(random_text(chance, 40), 0) for _ in range(800)],
            seed_terms=(),
            max_terms=2,
        )
    assert model.lexicon.entries == [Entry("grubnik", is_stem=True), Entry("snarfle")]


def test_score_toxicity_handles_empty_input(spark, untrained):
    assert score_toxicity(documents(spark, []), untrained).isEmpty()


def test_held_out_accuracy(spark, corpus_dir):
    labels = dict(rows_of(read_table(spark, corpus_dir, "labels"), "doc_id", "toxic"))
    result = rows_of(queries.toxicity_scores(spark, corpus_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in result
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in result
        if held_out and doc_id in labels
    ]
    assert (
        outcomes.count((1, 1)) >= 5
        and outcomes.count((1, 0)) + outcomes.count((0, 1)) <= 1
    )
