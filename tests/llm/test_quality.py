"""Tests that adaptive quality thresholds reject only the outliers within each group."""

from tests.helpers import to_multiset, rows
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillworks.llm import quality
from tillworks.llm.documents import read_table
from tillworks.operators import joins


def generate_text_with_symbols(seed):
    return generate_text(80, seed).replace(". ", ". ## ")


def collect_rejected_docs(docs, **options):
    results = quality.evaluate_quality(docs, **options)
    return rows(results.filter("NOT kept"), "key.doc_id", "broken_rules")


def test_same_text_passes_in_one_source_and_fails_in_another(spark):
    records = [(i, generate_text(80, i), "en", "novels") for i in range(30)]
    records += [
        (i, generate_text_with_symbols(i), "en", "manuals") for i in range(30, 60)
    ]
    records += [(60, generate_text_with_symbols(30), "en", "novels")]
    assert collect_rejected_docs(
        create_documents_df(spark, records), min_docs=20
    ) == to_multiset((60, ("symbols",)))


def test_each_rule_rejects_outliers_even_when_they_are_a_third_of_the_group(spark):
    records = [(i, generate_text(80, i), None, None) for i in range(40)]
    records += [(50, generate_text(80, 50).upper(), None, None)] * 20
    records += [
        (51, " ".join(word * 3 for word in generate_text(80, 51).split()), None, None),
        (
            52,
            "\nmenu\n".join(generate_text(10, seed) for seed in range(8))
            + "\nmenu" * 2,
            None,
            None,
        ),
        (
            53,
            f"{generate_text(24, 53)} {generate_text(52, 54)} {generate_text(24, 53)}",
            None,
            None,
        ),
        (54, generate_text(49, 55), None, None),
    ]
    assert collect_rejected_docs(
        create_documents_df(spark, records), min_docs=20
    ) == to_multiset(
        *[(50, ("capitals",))] * 20,
        (51, ("word_length",)),
        (52, ("duplicate_lines",)),
        (53, ("repeated_words",)),
        (54, ()),
    )


def test_source_with_rare_duplicate_lines_gets_its_own_threshold(spark):
    def generate_text_with_repeats(seed, n_repeats):
        unique_lines = [
            generate_text(20, 100 * seed + i) for i in range(24 - n_repeats)
        ]
        return "\n".join(unique_lines + ["refrain"] * (n_repeats + 1))

    # The texts with duplicate lines are synthetic.
    records = [(i, generate_text(80, i), "en", "novels") for i in range(60)]
    records += [(60, generate_text_with_repeats(60, 11), "en", "novels")]
    records += [(61, generate_text_with_repeats(61, 2), "en", "novels")]
    records += [(i, generate_text(80, i), "en", "songs") for i in range(100, 150)]
    records += [
        (i, generate_text_with_repeats(i, 11), "en", "songs") for i in range(150, 160)
    ]
    assert collect_rejected_docs(
        create_documents_df(spark, records), min_docs=20
    ) == to_multiset((60, ("duplicate_lines",)))


def test_small_groups_fall_back_to_language_then_corpus_thresholds(spark):
    records = [(i, generate_text(80, i), "en", f"site{i}") for i in range(70)]
    records += [
        (i, generate_text_with_symbols(i), "xx", f"site{i}") for i in range(70, 95)
    ]
    records += [
        (95, generate_text_with_symbols(95), "en", "new"),
        (96, generate_text_with_symbols(96), "yy", "new"),
    ]
    assert {
        row[0]
        for row in collect_rejected_docs(
            create_documents_df(spark, records), min_docs=20
        )
    } == {95, 96}


def test_merged_sketches_give_same_thresholds_as_full_corpus(spark):
    metrics = quality.measure_quality(
        create_documents_df(spark, [(i, generate_text(60, i)) for i in range(41)])
    )
    sketches = [
        quality.sketch_signals(metrics.filter(f"key.doc_id % 2 = {parity}"))
        for parity in (0, 1)
    ]
    expected = quality.fit_thresholds(quality.sketch_signals(metrics))
    assert (
        quality.fit_thresholds(sketches[0].union(sketches[1])).collect()
        == expected.collect()
    )


def test_filter_preserves_schema_without_python_udfs_or_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    valid_records = [
        (1, generate_text(60, 1)),
        (1, generate_text(60, 1)),
        (None, generate_text(60, 2), None, None),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*valid_records, (1, "short"), (None, None)])
    )
    filtered_docs = quality.drop_low_quality(docs)
    assert filtered_docs.dtypes == docs.dtypes
    assert rows(filtered_docs, "doc_id", "text") == to_multiset(
        *[row[:2] for row in valid_records]
    )
    plan = quality.measure_quality(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_filter_on_metrics_does_not_repeat_sort_per_word(spark, odd_corpus):
    metrics = quality.measure_quality(read_table(spark, odd_corpus, "documents"))
    repetitive_docs = metrics.filter("n_repeat_words = 300").select("key.doc_id")
    assert (
        "sort_array"
        not in repetitive_docs._jdf.queryExecution().optimizedPlan().toString()
    )
    assert rows(repetitive_docs) == to_multiset((9,))
