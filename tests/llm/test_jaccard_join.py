import random
from collections import Counter
from itertools import combinations

from tests.llm.corpus import (
    write_data_folder,
    make_documents,
    find_connected_components,
    generate_text,
    count_rows,
)
from wardlight.llm import queries
from wardlight.llm.components import connected_components
from wardlight.llm.jaccard_join import JaccardJoin
from wardlight.llm.runtime import workspace
from wardlight.session import records_to_df


def brute_force_jaccard_join(
    rows: list[tuple], shingle_words: int, threshold_pct: int
) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each row by comparing all pairs."""
    shingle_sets = []
    for _, text in rows:
        words = tuple((text or "").encode().lower().split())
        shingle_sets.append({words[i:][:shingle_words] for i in range(len(words) > 0)})
        shingle_sets[-1].update(
            zip(*(words[offset:] for offset in range(shingle_words)))
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    components = find_connected_components(range(len(rows)), edges)
    degrees = Counter(sum(edges, ()))
    member_ids = [
        {rows[member][0] for member in components[i]} - {None} for i in range(len(rows))
    ]
    return [
        (doc_id, len(shingle_sets[i]), min(member_ids[i], default=None), degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate irregular chains of near-duplicates by repeatedly mutating a few base texts."""
    rng = random.Random(seed)
    boilerplate = generate_text(rng, 25)
    texts = [
        f"{boilerplate} {generate_text(rng, n_words)}" for n_words in (0, 4, 12, 40)
    ]
    while len(texts) < 150:
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = rng.choice("xyz")
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_near_duplicate_groups_match_brute_force_on_edge_cases(spark, tmp_path):
    words = [f"w{i}" for i in range(23)]
    long_text = generate_text(random.Random(2), 200_000)
    at_threshold = [(11, " ".join(words)), (10, "\t".join(words[:20]).upper())]
    below_threshold = [(9, " ".join(words[4:]))]
    rows = [*at_threshold, *below_threshold, (1, None), (2, None), (3, ""), (4, " \n")]
    rows += [
        (5, "a b"),
        (5, "a b"),
        (6, "A  B"),
        (7, "a b c"),
        (6, "a b c"),
        (8, "É"),
        (12, "é"),
    ]
    rows += [(None, "a b"), (None, "alone"), (21, long_text), (20, long_text[9000:])]

    data_dir = write_data_folder(tmp_path, documents=make_documents(spark, rows))

    expected = Counter(row[:3] for row in brute_force_jaccard_join(rows, 4, 85))
    assert {(11, 20, 10), (9, 16, 9)} <= set(expected)
    assert count_rows(queries.near_duplicate_groups(spark, data_dir), "*") == expected


def test_groups_match_brute_force_with_small_chunks(strained):
    rows = generate_near_duplicates(1)
    join = JaccardJoin(3, 0.8, fragments=2, chunk_sets=4, shard_bytes=3000)

    groups_df = join.groups(make_documents(strained, rows))

    assert count_rows(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == Counter(
        (*row[:3], row[0] == row[2]) for row in brute_force_jaccard_join(rows, 3, 80)
    )


def test_groups_match_brute_force_with_multi_stage_shingle_counting(spark):
    rows = generate_near_duplicates(3)
    join = JaccardJoin(3, 0.8, shard_bytes=1000, fan_out=3)

    groups_df = join.groups(make_documents(spark, rows))

    expected = Counter(row[:3] for row in brute_force_jaccard_join(rows, 3, 80))
    assert count_rows(groups_df, "doc_id", "n_shingles", "component_id") == expected


def test_each_edge_is_counted_once(spark):
    rows = generate_near_duplicates(2)
    join = JaccardJoin(3, 0.7, count_links=True, chunk_sets=10)

    groups_df = join.groups(make_documents(spark, rows))

    columns = "doc_id", "n_shingles", "component_id", "n_links"
    assert count_rows(groups_df, *columns) == Counter(
        brute_force_jaccard_join(rows, 3, 70)
    )


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    records = [{"node": a, "other": b} for a, b in edges]
    edges_df = records_to_df(spark, records, "node long, other long")

    with workspace(spark) as checkpoint:
        roots = dict(
            connected_components(edges_df, checkpoint, edges_per_task=40).collect()
        )

    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 140), 200], 100
    )
