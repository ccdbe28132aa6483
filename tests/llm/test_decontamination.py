import hashlib
import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pytest

from tests.llm.corpus import (
    write_data_folder,
    make_documents,
    generate_text,
    count_rows,
)
from wardlight.llm import queries
from wardlight.llm.decontamination import find_passages
from wardlight.llm.positional_index import build_index
from wardlight.llm.runtime import materialize
from wardlight.session import records_to_df


def make_benchmark(spark, items):
    records = [{"item_id": item_id, "text": text} for item_id, text in items]
    return records_to_df(spark, records, "item_id long, text string")


def tokenize_words(text: str | None) -> tuple[str, ...]:
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def get_word_ngrams(text: str | None, n: int) -> set[tuple]:
    words = tokenize_words(text)
    return {words[i : i + n] for i in range(max(len(words) - n + 1, 1))} - {()}


def is_subsequence(words: tuple, phrase: tuple) -> bool:
    remaining = iter(words)
    return all(word in remaining for word in phrase)


def find_matched_positions(words: tuple, phrases: set[tuple], slop: int) -> set[int]:
    positions = set()
    for phrase in phrases:
        for start in (i for i, word in enumerate(words) if word == phrase[0]):
            for end in range(start + len(phrase), start + len(phrase) + slop + 1):
                spans = words[start:end], words[start + 1 : end], words[start : end - 1]
                if [is_subsequence(span, phrase) for span in spans] == [
                    True,
                    False,
                    False,
                ]:
                    positions.update(range(start, end))
    return positions


def test_benchmark_overlap_matches_brute_force_on_edge_cases(spark, tmp_path):
    rng = random.Random(5)
    first_text = generate_text(rng, 14)
    second_text = generate_text(rng, 12)
    items = [
        (9, first_text),
        (10, first_text),
        (10, second_text),
        (None, "No id"),
        (3, "Zwölf 12"),
        (4, "?!"),
    ]
    items += [(5, None), (9, first_text)]
    rows = [
        (
            1,
            f"{generate_text(rng, 5)} {first_text.upper().replace(' ', ', ')}\n{second_text}",
        ),
        (2, " ".join(first_text.split()[:9])),
        (3, " ".join(first_text.split()[9:])),
        (4, "zwölf_12 ZWÖLF 12 no ID"),
        (4, "zwölf_12 ZWÖLF 12 no ID"),
        (4, "zwölf"),
        (None, second_text),
        (5, None),
        (6, ""),
        (7, f"{generate_text(rng, 200_000)} {' '.join(first_text.split()[2:13])}"),
    ]
    expected = Counter()
    for doc_id, text in rows:
        words = tokenize_words(text)
        hits = [
            (item_id, find_matched_positions(words, get_word_ngrams(item_text, 10), 0))
            for item_id, item_text in items
        ]
        matched_ids = sorted(
            {
                str(item_id)
                for item_id, positions in hits
                if positions and item_id is not None
            }
        )
        n_hit = len(set().union(*(positions for _, positions in hits)))
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        expected[doc_id, len(words), n_hit, len(matched_ids), digest, n_hit > 0] += 1

    tables = {
        "documents": make_documents(spark, rows),
        "benchmark": make_benchmark(spark, items),
    }
    result = queries.benchmark_overlap(spark, write_data_folder(tmp_path, **tables))

    assert count_rows(result, "*") == expected


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_matches_across_segments_and_blocks(spark, slop):
    rng = random.Random(slop)
    texts = [" ".join(rng.choices("aaabbcde", k=rng.randint(0, 30))) for _ in range(60)]
    items = [" ".join(rng.choices("aabbcdef", k=rng.randint(1, 7))) for _ in range(12)]
    index = materialize(
        build_index(make_documents(spark, enumerate(texts)), segment_bytes=300)
    )

    passages_df = find_passages(
        index, make_benchmark(spark, enumerate(items)), 4, slop, block_bytes=200
    )

    assert sorted(
        (row.doc_id, int(row.item_id), position)
        for row in passages_df.collect()
        for position in range(row.start, row.end)
    ) == sorted(
        (doc_id, item_id, position)
        for doc_id, text in enumerate(texts)
        for item_id, item_text in enumerate(items)
        for position in find_matched_positions(
            tokenize_words(text), get_word_ngrams(item_text, 4), slop
        )
    )
