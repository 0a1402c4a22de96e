"""Test that CLI jobs produce complete output and models behave the same after save and load."""

import pytest

from tests.helpers import to_multiset, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tillworks.cli import build_parser
from tillworks.llm import jobs, language_model, model_files, quality, substrings
from tillworks.llm.documents import read_table


def run(spark, *argv):
    args = vars(build_parser(jobs.PROGRAM).parse_args(argv))
    job, _, _ = (args.pop(name) for name in ("job", "master", "output"))
    return job(spark, **args)


def test_packed_sequences_and_token_files_preserve_token_count(
    spark, odd_corpus, encode, target
):
    n_tokens = sum(len(encode(text)) for _, text, *_ in EDGE_CASE_DOCUMENTS)
    sequences = run(
        spark, "pack_sequences", "--corpus-dir", odd_corpus, "--capacity", "512"
    )
    lengths = [len(row.ids) // 4 for row in sequences.collect()]
    assert (sum(lengths), max(lengths)) == (n_tokens, 512)
    manifest = run(
        spark, "write_token_files", "--corpus-dir", odd_corpus, "--target-dir", target
    )
    assert sum(row.n_tokens for row in manifest.collect()) == n_tokens


def test_saved_tagger_masks_pii_in_another_corpus(spark, small_dir, odd_corpus, target):
    run(spark, "train_tagger", "--corpus-dir", small_dir, "--model-dir", target)
    tagger = model_files.load_tagger(spark, target)
    # Synthetic phone number in a format that no rule matches.
    assert tagger.find(["please call (212) 555-0147 today"]) == [[("phone", 12, 26)]]
    masked_docs = run(
        spark, "mask_personal_data", "--corpus-dir", odd_corpus, "--model-dir", target
    )
    assert rows(masked_docs.filter("text LIKE '%[EMAIL]%'"), "doc_id") == to_multiset(
        (12,)
    )
    with pytest.raises(FileExistsError):
        model_files.save_tagger(spark, tagger, target)


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_saved_language_model_reproduces_scores(
    spark, request, corpus, odd_corpus, target
):
    train_docs = read_table(spark, request.getfixturevalue(corpus), "documents")
    model = language_model.fit_language_model(train_docs)
    model_files.save_language_model(model, target)
    before = language_model.score_documents(
        read_table(spark, odd_corpus, "documents"), model
    )
    after = run(
        spark, "score_documents", "--corpus-dir", odd_corpus, "--model-dir", target
    )
    expected, actual = [
        sorted(row.score for row in df.collect()) for df in (before, after)
    ]
    assert actual == pytest.approx(expected, rel=1e-9) and len(actual) == len(
        EDGE_CASE_DOCUMENTS
    )


def test_degraded_source_is_filtered_using_previous_crawl_as_baseline(spark, target):
    clean_docs = create_documents_df(
        spark, [(n, generate_text(60, n)) for n in range(400)]
    )
    quality.sketch_signals(quality.measure_quality(clean_docs)).write.parquet(target)
    # Deliberately corrupted texts, with a symbol after every word.
    corrupted_docs = create_documents_df(
        spark, [(n, generate_text(60, n).replace(" ", "# ")) for n in range(120)]
    )
    assert quality.drop_low_quality(corrupted_docs).count() == 120
    assert quality.drop_low_quality(
        corrupted_docs, earlier=spark.read.parquet(target)
    ).isEmpty()


def test_strip_duplicate_spans_preserves_schema_and_remaining_whitespace(spark):
    passage = generate_text(60, 1000)
    records = [
        *EDGE_CASE_DOCUMENTS,
        (20, passage),
        (21, f" Title\n\n{passage}\n\nfirst\n\tsecond "),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, records))
    stripped_docs = substrings.strip_duplicate_spans(docs)
    actual = rows(stripped_docs, "doc_id", "text", "n_chars")
    assert stripped_docs.dtypes == docs.dtypes
    assert actual >= to_multiset(
        (21, " Title\n\nfirst\n\tsecond ", 22), (1, None, 0), (7, "", 0)
    )
    normalized = [
        (doc_id, " ".join(words_of(text))) for doc_id, text, _ in actual.elements()
    ]
    assert to_multiset(*normalized) == rows(
        substrings.remove_duplicate_spans(docs), "key.doc_id", "text"
    )
