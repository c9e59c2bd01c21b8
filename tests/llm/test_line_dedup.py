import random
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql.functions import lit

from leashline.llm import line_dedup
from leashline.llm.corpus import document_key, read_corpus
from leashline.llm.line_dedup import ChunkingSettings, remove_repeated_chunks
from leashline.llm.queries import deduplicated_lines
from tests.compare import assert_same_rows, physical_plan
from tests.llm.builders import (
    assert_extra_columns_preserved,
    assert_native_plan,
    make_document,
    documents,
    lines,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_paragraphs(text_lines: list[str]) -> set[tuple[int, int]]:
    word_counts = [len(split_words(line)) for line in text_lines]
    spans = set()
    for start in (i for i, count in enumerate(word_counts) if count):
        for scan_range in (range(start, len(text_lines)), range(start, -1, -1)):
            total_words = 0
            for index in scan_range:
                total_words += word_counts[index]
                if total_words > 50:
                    spans.add((min(start, index), max(start, index) + 1))
                    break
    return spans


def reference_chunks(text_lines: list[str]) -> list[tuple[int, int]]:
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in text_lines]
    window_hashes = [(a << 1 | a >> 63) % 2**64 ^ b for a, b in pairwise(hashes)]
    chunks = reference_paragraphs(text_lines)
    last_boundary = [0, 0]
    for i, window_hash in enumerate(window_hashes):
        chunks.add((last_boundary[window_hash % 2], i + 2))
        last_boundary[window_hash % 2] = i
    return sorted(
        chunks | {(start, len(text_lines)) for start in last_boundary if window_hashes}
    )


def reference_dedup(docs) -> list[tuple]:
    rows = sorted(
        docs.select(document_key(docs).alias("key"), "doc_id", "text").collect(),
        key=lambda row: row.key,
    )
    seen, results = set(), {}
    for key, doc_id, text in dict.fromkeys(rows):
        text_lines, duplicate_count, removed = (text or "").split("\n"), 0, set()
        for start, end in reference_chunks(text_lines):
            content = "\n".join(text_lines[start:end])
            if content in seen and split_words(content):
                duplicate_count += 1
                removed.update(range(start, end))
            seen.add(content)
        remaining = text and "\n".join(
            line for i, line in enumerate(text_lines) if i not in removed
        )
        results[key] = (doc_id, remaining, duplicate_count, len(removed))
    return [results[row.key] for row in rows]


def get_deduplicated_texts(
    spark, texts: list[str | None], chunking: ChunkingSettings = ChunkingSettings()
) -> list[str | None]:
    result = remove_repeated_chunks(
        documents(spark, [make_document(*row) for row in enumerate(texts)]), chunking
    )
    return [row.text for row in sorted(result.collect())]


@pytest.fixture
def shared_passage(spark):
    rng = random.Random(8)
    passage = lines(rng, 40)
    texts = [
        "\n".join(lines(rng, offset) + passage + lines(rng, 5)) for offset in range(12)
    ]
    return documents(spark, [make_document(*row) for row in enumerate(texts)]), passage


def test_matches_sequential_reference(spark, corpus, many_partitions):
    result = deduplicated_lines(spark, corpus)
    assert_same_rows(
        result.collect(),
        reference_dedup(read_corpus(spark, corpus).select("doc_id", "text")),
    )
    assert_native_plan(result)


@pytest.mark.parametrize("window", [1, 2, 3])
def test_detects_passage_at_any_offset_and_keeps_first_occurrence(
    shared_passage, window
):
    docs, passage = shared_passage
    first, *others = zip(
        sorted(docs.collect()),
        sorted(remove_repeated_chunks(docs, ChunkingSettings(window)).collect()),
    )
    assert first[0].text == first[1].text
    for before, after in others:
        remaining = after.text.split("\n")
        assert [x for x in remaining if x not in passage] == [
            x for x in before.text.split("\n") if x not in passage
        ]
        assert after.removed_lines == 40 - len(set(remaining) & set(passage)) >= 39


@pytest.mark.parametrize("window", [1, 2, 3])
def test_duplicate_of_minimum_guaranteed_length_keeps_at_most_one_line(spark, window):
    rng = random.Random(10)
    passages = [lines(rng, window + 2) for _ in range(200)]
    doc_parts = [
        (lines(rng, rng.randint(0, 3)), passage, lines(rng, rng.randint(0, 3)))
        for passage in passages * 2
    ]
    texts = [
        "\n".join(prefix + passage + suffix) for prefix, passage, suffix in doc_parts
    ]
    results = get_deduplicated_texts(spark, texts, ChunkingSettings(window))
    assert results[:200] == texts[:200]
    for (prefix, passage, suffix), result in zip(doc_parts[200:], results[200:]):
        assert result in [
            "\n".join(prefix + remaining + suffix)
            for remaining in ([], passage[:1], passage[-1:])
        ]


def test_deduplicates_single_line_over_fifty_words(spark):
    rng = random.Random(11)
    short, long = (f" {generate_text(rng, word_count)}\t" for word_count in (50, 51))
    texts = [f"a\n{short}\nb\n{long}\nc", f"d\n{long}\ne\n{short}\nf", long, short]
    assert get_deduplicated_texts(spark, texts) == [
        texts[0],
        f"d\ne\n{short}\nf",
        "",
        short,
    ]
    assert (
        get_deduplicated_texts(spark, texts, ChunkingSettings(paragraph_words=None))
        == texts
    )


@pytest.mark.parametrize(
    "sizes",
    [(43, 49), (41, 19, 14), (1, 50), (3, 60, 2), (30, 0, 21), (9,) * 6, (1,) * 51],
)
def test_removes_entire_duplicate_over_fifty_words_regardless_of_line_breaks(
    spark, sizes
):
    rng = random.Random(13)
    passages = [
        "\n".join(" ".join(f"w{rng.getrandbits(40)}" for _ in range(n)) for n in sizes)
        for _ in range(30)
    ]
    texts = [
        f"before {i}\n{passage}\nafter {i}" for i, passage in enumerate(passages * 2)
    ]
    assert get_deduplicated_texts(spark, texts) == texts[:30] + [
        f"before {i}\nafter {i}" for i in range(30, 60)
    ]


def test_keeps_duplicate_line_pair_totalling_fifty_words(spark):
    rng = random.Random(14)
    pair = f"{generate_text(rng, 20)}\n{generate_text(rng, 30)}"
    texts = [f"a\n{pair}\nb", f"c\n{pair}\nd"]
    assert get_deduplicated_texts(spark, texts) == texts


def test_overlapping_duplicates_preserve_first_occurrence_of_each_line(spark):
    rng = random.Random(12)
    line_pool = [*lines(rng, 4), generate_text(rng, 60), "", " "]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 40))) for _ in range(150)
    ]
    docs = documents(spark, [make_document(*row) for row in enumerate(texts)]).select(
        "doc_id", "text"
    )
    results = sorted(remove_repeated_chunks(docs).collect())
    assert_same_rows(results, reference_dedup(docs))
    for line in line_pool:
        first_index = next(
            i for i, text in enumerate(texts) if line in text.split("\n")
        )
        assert line in results[first_index].text.split("\n")


def test_hash_collisions_do_not_cause_false_positives(shared_passage, monkeypatch):
    docs = shared_passage[0].select("doc_id", "text")
    monkeypatch.setattr(line_dedup, "chunk_digest", lambda content: lit(0))
    assert_same_rows(remove_repeated_chunks(docs).collect(), reference_dedup(docs))


def test_empties_duplicate_documents_except_single_line_and_blank_ones(spark):
    texts = ["a\nb\nc", "a\nb\nc", "one line", "one line", "\n \n", "\n \n", None]
    assert get_deduplicated_texts(spark, texts) == ["a\nb\nc", "", *texts[2:]]


def test_removes_duplicates_within_a_document(spark):
    docs = documents(
        spark, [make_document(1, "\n".join(lines(random.Random(9), 10) * 2_000))]
    ).select("doc_id", "text")
    (result,) = remove_repeated_chunks(docs).collect()
    assert [tuple(result)] == reference_dedup(docs) and result.removed_lines > 19_950


def test_preserves_extra_columns(shared_passage):
    result = remove_repeated_chunks(
        with_conflicting_columns(shared_passage[0], "removed_lines", "chunks")
    )
    assert_extra_columns_preserved(result)
    assert dict(result.dtypes)["removed_lines"] == "bigint"


def test_texts_are_shuffled_once(spark, sample_corpus, many_partitions):
    result = remove_repeated_chunks(read_corpus(spark, sample_corpus))
    result.collect()
    assert (
        physical_plan(result).split("Initial Plan")[0].count("FileScan parquet [doc_id")
        == 1
    )
