import numpy as np

from tessera.operators import linear
from tessera.plans import players


def test_constant_features_are_scaled_to_zero():
    x = np.array([[1.0, 5.0], [3.0, 5.0]])
    stats = (2, x.sum(0), 3.0, x.T @ x, x.T @ np.array([1.0, 2.0]), 5.0)
    _, sums, _, products, _, _ = linear.rescaled(stats, stats)
    assert np.allclose(sums, 0) and np.allclose(products, [[2, 0], [0, 0]])
