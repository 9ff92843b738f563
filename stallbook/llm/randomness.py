"""Statistical tests of whether tokens were sampled uniformly at random from an encoding's alphabet."""

import math
import string
from collections.abc import Sequence

import numpy as np

from stallbook.llm.arrays import lengths_to_run_ids

# Alphabets of the encodings used for secret keys, smallest first.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "lower base32": string.ascii_lowercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_letters,
    "base64": string.ascii_letters + string.digits + "+/",
    "base64url": string.ascii_letters + string.digits + "-_",
}
_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.punctuation,
)
_SYMBOLS = {name: frozenset(alphabet) for name, alphabet in ALPHABETS.items()}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet covering the token, if any. Numbers and plain words return None."""
    if token.isdigit() or token.isalpha() and (token[1:].islower() or token.isupper()):
        return None
    token_chars = set(token)
    return next(
        (name for name, symbols in _SYMBOLS.items() if token_chars <= symbols), None
    )


def compute_p_values(tokens: Sequence[str], encoding: str) -> np.ndarray:
    """Return each token's combined p-value (Fisher's method): roughly uniform for random tokens, near 0 otherwise."""
    alphabet = ALPHABETS[encoding]
    lengths = np.array([len(token) for token in tokens])
    token_indices = lengths_to_run_ids(lengths)
    translation_table = bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    symbols = np.frombuffer(
        "".join(tokens).encode().translate(translation_table), np.uint8
    )
    alphabet_classes = [
        next(char_class for char_class in _CLASSES if symbol in char_class)
        for symbol in alphabet
    ]
    _, symbol_to_class, class_sizes = np.unique(
        alphabet_classes, return_inverse=True, return_counts=True
    )
    classes = symbol_to_class[symbols]
    class_probs = class_sizes / len(alphabet)

    p_values = [
        _chi_squared_test(
            symbols, np.full(len(alphabet), 1 / len(alphabet)), token_indices, lengths
        ),
        _chi_squared_test(classes, class_probs, token_indices, lengths),
        _runs_test(classes, token_indices, lengths),
        _serial_correlation_test(symbols, len(alphabet), token_indices, lengths),
    ]
    half_statistic = -np.log(np.maximum(p_values, 1e-100)).sum(axis=0)
    return np.exp(-half_statistic) * sum(
        half_statistic**power / math.factorial(power) for power in range(len(p_values))
    )


def _chi_squared_test(
    categories: np.ndarray,
    expected_probs: np.ndarray,
    token_indices: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Test each token's category frequencies against `expected_probs`, using the Wilson-Hilferty approximation."""
    observed_keys, counts = np.unique(
        token_indices * len(expected_probs) + categories, return_counts=True
    )
    token_index, category = np.divmod(observed_keys, len(expected_probs))
    statistic = (
        np.bincount(token_index, counts**2 / expected_probs[category]) / lengths
        - lengths
    )
    degrees_of_freedom = len(expected_probs) - 1
    variance = 2 / (9 * degrees_of_freedom)
    return _upper_tail(
        (np.cbrt(statistic / degrees_of_freedom) - 1 + variance) / math.sqrt(variance)
    )


def _runs_test(
    classes: np.ndarray, token_indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Test whether each token's number of character-class runs is consistent with a random order (Wald-Wolfowitz)."""
    counts = np.bincount(
        token_indices * len(_CLASSES) + classes, minlength=len(lengths) * len(_CLASSES)
    )
    n, sum_squares, sum_cubes = (
        (counts.reshape(len(lengths), -1) ** float(power)).sum(axis=1)
        for power in (1, 2, 3)
    )
    excess_runs = (
        _sum_adjacent_pairs(classes[1:] != classes[:-1], token_indices)
        - n
        + sum_squares / n
    )
    variance = (
        sum_squares * (sum_squares + n * (n + 1)) - 2 * n * sum_cubes - n**3
    ) / (n**2 * (n - 1))
    return 2 * _upper_tail(np.abs(excess_runs) / np.sqrt(np.maximum(variance, 1e-9)))


def _serial_correlation_test(
    symbols: np.ndarray,
    alphabet_size: int,
    token_indices: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Test for lag-1 autocorrelation in the alphabet indices of each token's characters."""
    standardized = (symbols - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    return 2 * _upper_tail(
        np.abs(_sum_adjacent_pairs(standardized[1:] * standardized[:-1], token_indices))
        / np.sqrt(lengths - 1)
    )


def _sum_adjacent_pairs(values: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
    return np.bincount(
        token_indices[1:], values * (token_indices[1:] == token_indices[:-1])
    )


def _upper_tail(z_scores: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.erfc, z_scores / math.sqrt(2)), float) / 2
