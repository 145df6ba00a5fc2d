"""Statistical tests for whether a short string could be uniformly random.

Each test returns the probability that a random string of the same length and encoding would give
a statistic at least as extreme. Generated keys get uniformly distributed p-values, while words and
names get very small ones.
"""

import math
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# The character classes of each encoding, ordered by ascending alphabet size.
ENCODINGS = {
    "decimal": ("01234", "56789"),
    "hex": (digits, "abcdef"),
    "upper hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "url base64": (digits + "-_", ascii_uppercase, ascii_lowercase),
}


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding whose alphabet covers `token`, or None.

    Letter-only tokens count as base62, since without a digit there is no evidence of a
    single-case alphabet.
    """
    if token.isalpha():
        return "base62"
    chars = set(token)
    return next(
        (
            name
            for name, char_classes in ENCODINGS.items()
            if chars <= set("".join(char_classes))
        ),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Run all randomness tests and combine their p-values using Fisher's method."""
    char_classes = ENCODINGS[encoding]
    alphabet = "".join(char_classes)
    values = [alphabet.index(char) for char in token]
    p_values = (
        uniformity_p_value(token, char_classes),
        uniformity_p_value(token, tuple(alphabet)),
        runs(values, len(alphabet)),
        serial_correlation_p_value(values, len(alphabet)),
    )
    statistic = -2 * sum(math.log(max(p_value, 1e-300)) for p_value in p_values)
    return chi_squared_tail(statistic, 2 * len(p_values))


def uniformity_p_value(token: str, char_classes: tuple[str, ...]) -> float:
    """Run Pearson's chi-squared test that character class counts are proportional to class sizes."""
    counts = Counter(token)
    expected_per_char = len(token) / sum(map(len, char_classes))
    statistic = sum(
        (sum(counts[char] for char in chars) - expected_per_char * len(chars)) ** 2
        / (expected_per_char * len(chars))
        for chars in char_classes
    )
    return chi_squared_tail(statistic, len(char_classes) - 1)


def runs(values: list[int], alphabet_size: int) -> float:
    """Return the runs test p-value. Random values switch between low and high half of the time."""
    is_high = [2 * value >= alphabet_size for value in values]
    num_pairs = len(values) - 1
    num_changes = sum(a != b for a, b in pairwise(is_high))
    return _two_sided_p_value((2 * num_changes - num_pairs) / math.sqrt(num_pairs))


def serial_correlation_p_value(values: list[int], alphabet_size: int) -> float:
    """Return the p-value for the null hypothesis that consecutive values are uncorrelated."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    product_sum = sum((a - mean) * (b - mean) for a, b in pairwise(values))
    return _two_sided_p_value(product_sum / variance / math.sqrt(len(values) - 1))


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the upper-tail probability, using the finite series for integer degrees of freedom."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    exponents = (dof / 2 - step for step in range(1, dof // 2 + 1))
    series = sum(
        math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in exponents
    )
    return min(series + (math.erfc(math.sqrt(half)) if dof % 2 else 0.0), 1.0)


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
