"""Check the hand-written analytic gradients against finite differences."""

import numpy as np
import pytest

from cartflow.llm import bilstm, quality_model

OFFSETS = np.array([0, 3, 4, 9])


def assert_gradients(weights, predict, gradients, labels):
    def compute_loss() -> float:
        probs = predict()
        return -np.mean(labels * np.log(probs) + (1 - labels) * np.log(1 - probs))

    rng = np.random.default_rng(1)
    assert gradients.keys() == weights.keys()
    for name, gradient in gradients.items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        baseline_loss = compute_loss()
        weights[name] += delta
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=0
        ), name
        weights[name] -= delta


def perturb_weights(weights, rng):
    return {
        name: value + rng.normal(0, 0.2, value.shape) for name, value in weights.items()
    }


def test_gated_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = perturb_weights(quality_model.starting_weights(rng), rng)
    labels = np.array([1, 0, 1])
    features = rng.normal(size=(9, len(weights["encoder"])))
    gradients = quality_model.AttentionPass(weights, features, OFFSETS).gradients(
        labels
    )
    assert_gradients(
        weights,
        lambda: quality_model.AttentionPass(weights, features, OFFSETS).scores,
        gradients,
        labels,
    )


def test_bilstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = perturb_weights(bilstm.init_weights(rng, 6), rng)
    features = rng.normal(size=(9, 6))
    labels = rng.integers(2, size=9)
    gradients = bilstm.BiLSTMPass(weights, features, OFFSETS, training=True).gradients(
        labels
    )
    assert_gradients(
        weights,
        lambda: bilstm.BiLSTMPass(weights, features, OFFSETS).chances,
        gradients,
        labels,
    )


def test_bilstm_context_is_bidirectional_and_does_not_leak_across_sequences():
    rng = np.random.default_rng(0)
    weights = bilstm.init_weights(rng, 6)
    features = rng.normal(size=(9, 6))
    baseline_probs = bilstm.BiLSTMPass(weights, features, OFFSETS).chances
    features[6] += 1
    assert (
        bilstm.BiLSTMPass(weights, features, OFFSETS).chances != baseline_probs
    ).tolist() == [False] * 4 + [True] * 5
