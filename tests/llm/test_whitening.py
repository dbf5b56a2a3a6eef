"""Test whitening against a dense double-precision SVD."""

import numpy as np
import pytest

from reqsift.llm import eigen, jobs, whitening
from reqsift.sources.tables import create_literal_table, read_table
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import make_df, with_clashing_columns

INF, NAN = float("inf"), float("nan")
SPECTRA = {
    "apart": np.arange(1.0, 41),
    "closer than a float can tell": np.concatenate(
        [1 + 1e-9 * np.arange(6), [2, 3, 3 + 1e-7]]
    ),
    "at the edge of a cluster": 1 + np.cumsum(10.0 ** np.linspace(-7, -2, 60)),
    "repeated": np.array([0.0, 0, 1, 1, 1, 5]),
    "graded": 10.0 ** np.arange(-12, 1),
    "beyond floats": 1e80 * np.arange(1, 5),
}


def make_matrix_with_eigenvalues(eigenvalues):
    basis = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = (basis * eigenvalues) @ basis.T
    return (matrix + matrix.T) / 2, basis


def reference_whitening(matrix, n_components):
    """Return the whitened rows and the explained variance ratio of each component."""
    centred = matrix - matrix.mean(axis=0)
    left_vectors, singular_values, _ = np.linalg.svd(centred, full_matrices=False)
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    return (
        left_vectors[:, :n_components] * len(matrix) ** 0.5,
        variance_ratios[:n_components],
    )


def assert_close_up_to_sign(actual, expected):
    assert (
        np.abs(actual * np.sign((actual * expected).sum(axis=0)) - expected).max()
        < 1e-9
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_refined_eigenvectors_have_double_precision(name):
    matrix = make_matrix_with_eigenvalues(SPECTRA[name])[0]
    scale = SPECTRA[name].max()
    eigenvalues, eigenvectors = eigen.decompose(matrix)
    assert np.abs(eigenvalues - SPECTRA[name][::-1]).max() < 1e-13 * scale
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < 1e-13 * scale
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-13
    )


def test_refinement_skips_eigh_for_well_separated_eigenvalues(monkeypatch):
    matrix, basis = make_matrix_with_eigenvalues(SPECTRA["apart"])
    monkeypatch.delattr(np.linalg, "eigh")
    assert (
        np.abs(eigen.refine(matrix, basis.astype(np.float32))[1] - basis).max() < 1e-13
    )


def test_sample_embeddings_match_brute_force(spark, sample_data):
    vectors = collect_sorted_tuples(
        read_table(spark, sample_data, "embeddings").select("vec_id", "embedding")
    )
    actual = collect_sorted_tuples(jobs.whiten_embeddings(spark, sample_data))
    assert [row[0] for row in actual] == [row[0] for row in vectors]
    expected, _ = reference_whitening(np.array([row[1] for row in vectors]), 8)
    assert_close_up_to_sign(np.array([row[1] for row in actual]), expected)


def test_audit_is_exact_with_large_mean_offset(spark):
    unshifted = np.random.default_rng(2).integers(-50, 50, (301, 5)) * [1, 2, 3, 4, 5]
    rows = list(enumerate((unshifted + 10**12).tolist()))
    vectors = create_literal_table(spark, rows, "vec_id long, embedding array<long>")
    audit = (
        whitening.audit_quantised(vectors, 3).orderBy("vec_id", "component").toPandas()
    )
    whitened, variance_ratios = reference_whitening(unshifted, 3)
    assert audit.component.tolist() == [1, 2, 3] * 301 and set(audit.n) == {301}
    assert (
        audit.deviation[::3].tolist()
        == ((301 * unshifted - unshifted.sum(0)) ** 2).sum(1).tolist()
    )
    assert_close_up_to_sign(audit.whitened.to_numpy().reshape(-1, 3), whitened)
    assert (
        np.allclose(audit.explained[:3], variance_ratios, rtol=1e-10)
        and audit.identity_error[0] < 1e-10
    )


def test_drops_invalid_vectors_and_keeps_duplicate_and_null_ids(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [-1, 0]),
        (3, [-1, 0]),
        (4, [0, 3]),
        (None, [0, -3]),
    ]
    invalid_rows = [
        (9, vector) for vector in (None, [], [1, None], [NAN, 1], [-INF, 1])
    ]
    vectors = with_clashing_columns(
        make_df(spark, valid_rows + invalid_rows, "embeddings"), "whitened"
    )
    actual = collect_sorted_tuples(
        whitening.whiten(vectors, whitening.fit(vectors)).select("vec_id", "whitened")
    )
    expected = [[y / 3**0.5, x * 1.5**0.5] for _, (x, y) in valid_rows]
    assert [row[0] for row in actual] == [row[0] for row in valid_rows]
    assert np.allclose([row[1] for row in actual], expected)


def test_repeated_eigenvalues_yield_identity_covariance(spark):
    axis_vectors = np.vstack([np.eye(4), -np.eye(4)]).tolist()
    vectors = make_df(spark, list(enumerate(axis_vectors)), "embeddings")
    assert (
        whitening.identity_error(whitening.whiten(vectors, whitening.fit(vectors)))
        < 1e-12
    )


@pytest.mark.parametrize(
    ("vectors", "whitened"),
    [([], []), ([[7, 8]] * 3, [0] * 6), ([[1, 2], [3, 6]], [-1, 0, 1, 0])],
    ids=["empty", "all equal", "on a line"],
)
def test_zero_variance_components_whiten_to_zero(spark, vectors, whitened):
    df = create_literal_table(
        spark, enumerate(vectors), "vec_id long, embedding array<long>"
    )
    assert [
        row[4] for row in collect_sorted_tuples(whitening.audit_quantised(df))
    ] == pytest.approx(whitened)


def test_mismatched_dimensions_raise_descriptive_error(spark):
    with pytest.raises(ValueError, match="2 to 3 entries"):
        whitening.fit(make_df(spark, [(1, [1, 2]), (2, [1, 2, 3])], "embeddings"))
