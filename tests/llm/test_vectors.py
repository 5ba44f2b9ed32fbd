"""Near-duplicate embeddings against all pairs."""

import numpy as np

from knockwise.llm import queries, vectors


def _cosines(matrix):
    units = matrix.astype(np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    return units @ units.T


def _components(linked):
    label = np.arange(len(linked))
    while True:
        new = np.array([min(label[i], label[row].min(initial=i)) for i, row in enumerate(linked)])
        if np.array_equal(new, label):
            return label
        label = new


def _clusters(rng, sizes, noise):
    parts = []
    for size in sizes:
        centre = rng.normal(size=48)
        parts.append(centre / np.linalg.norm(centre) + rng.normal(size=(size, 48)) * noise / np.sqrt(48))
    return np.concatenate(parts)


def test_links_and_groups_match_all_pairs(spark, tmp_path):
    rng = np.random.default_rng(1)
    matrix = np.concatenate([_clusters(rng, [150, 20, 5, 2, 2] + [1] * 200, 0.15), np.zeros((0, 48))])
    matrix = np.concatenate([matrix, matrix[:1].repeat(40, axis=0), matrix[:3] * 1e-30, matrix[3:5] * 1e30])
    linked = _cosines(matrix) >= 0.9
    np.fill_diagonal(linked, False)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(matrix)]
    odd = [None, [], [0.0] * 48, [None] + [1.0] * 47, [float("nan")] * 48, [float("inf")] + [0.0] * 47, [1.0, 2.0]]
    rows += [(10_000 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r.vec_id: r for r in queries.link_embeddings(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    groups = _components(linked)
    for i in range(len(matrix)):
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum(), groups[i])
    for i in range(10_000, 10_000 + len(odd)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert sum(r.kept for r in found.values()) == len(set(groups)) + len(odd)


def test_pairs_at_the_threshold_are_found(spark):
    """Recall where it is hardest: cosines from 0.9 to 0.93."""
    rng = np.random.default_rng(2)
    first = rng.normal(size=(1500, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other = rng.normal(size=first.shape)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = rng.uniform(0.901, 0.93, (1500, 1))
    second = cosine * first + np.sqrt(1 - cosine**2) * other
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.concatenate([first, second]))]
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert found.where("n_links > 0").count() / len(rows) > 0.97


def test_crowded_cells_are_dealt_out_and_count_once(spark):
    rng = np.random.default_rng(3)
    matrix = _clusters(rng, [130, 60], 0.1)
    linked = _cosines(matrix) >= 0.9
    nodes = [(i, v.astype(np.float32).tolist(), 1) for i, v in enumerate(matrix)]
    frame = spark.createDataFrame(nodes, "node long, vector array<float>, copies long")
    found = vectors.link_vectors(frame, part_rows=25).groupBy("node").sum("links").collect()
    assert {r[0]: r[1] for r in found} == {i: n for i, n in enumerate(linked.sum(axis=1) - 1) if n}


def test_lattice_points_are_the_nearest():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(200, 8)) * 2
    nearest = vectors.nearest_lattice_points(points, 3) / 2
    assert np.allclose(nearest.sum(axis=2) % 2, 0) or np.allclose(nearest.sum(axis=2) % 1, 0)
    best = ((points - nearest[:, 0]) ** 2).sum(axis=1)
    assert (best <= 1 + 1e-9).all()  # the covering radius of E8
    steps = np.array([[a * (k == i) + b * (k == j) for k in range(8)] for i in range(8) for j in range(i) for a in (-1, 1) for b in (-1, 1)])
    around = ((points[:, None] - nearest[:, :1] - steps[None]) ** 2).sum(axis=2)
    assert (around.min(axis=1) >= best - 1e-9).all()


def test_no_vectors(spark, empty_folder):
    assert queries.link_embeddings(spark, empty_folder).count() == 0
