"""Smoothing methods that discount observed n-grams to reserve probability mass for unseen ones."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

# Katz smoothing treats counts above this threshold as reliable.
MAX_DISCOUNTED_COUNT = 5
SPECTRUM_SIZE = MAX_DISCOUNTED_COUNT + 2


@dataclass(frozen=True)
class Smoothing:
    """A smoothing method for an n-gram model.

    `discounts` maps the frequency spectrum (the number of n-grams seen 0, 1, 2... times) to a
    discount per count. The last discount applies to all higher counts. An `interpolated` model
    always mixes in the lower orders and uses continuation counts for them. A backoff model uses
    the lower orders only for unseen n-grams, with raw counts.
    """

    discounts: Callable[[Sequence[int]], list[float]]
    interpolated: bool


def good_turing_discounts(n: Sequence[int]) -> list[float]:
    """Return Katz's (1987) Good-Turing discounts, scaled so the total discounted mass is n[1].

    If the spectrum is too sparse or noisy for valid discounts, lower the count threshold. As a last
    resort, discount only singletons, by 0.5.
    """
    for k in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if all(n[1 : k + 2]) and (scale := 1 - (k + 1) * n[k + 1] / n[1]) > 0:
            discounts = {
                r: (r - (r + 1) * n[r + 1] / n[r]) / scale for r in range(1, k + 1)
            }
            if all(0 < discount < r for r, discount in discounts.items()):
                return [0.0, *discounts.values(), 0.0]
    return [0.0, 0.5, 0.0]


def kneser_ney_discounts(n: Sequence[int]) -> list[float]:
    """Return Chen and Goodman's (1998) three modified Kneser-Ney discounts.

    If the spectrum is too sparse or noisy, fall back to half of the counts 1, 2 and 3.
    """
    if all(n[1:5]):
        y = n[1] / (n[1] + 2 * n[2])
        discounts = {r: r - (r + 1) * y * n[r + 1] / n[r] for r in (1, 2, 3)}
        if all(0 < discount < r for r, discount in discounts.items()):
            return [0.0, *discounts.values()]
    return [0.0, 0.5, 1.0, 1.5]


def estimate_unseen_words(n: Sequence[int]) -> int:
    """Return Chao's estimate of the number of unseen words, which share the reserved mass."""
    return 1 + n[1] * (n[1] - 1) // (2 * (n[2] + 1))


KATZ = Smoothing(good_turing_discounts, interpolated=False)
MODIFIED_KNESER_NEY = Smoothing(kneser_ney_discounts, interpolated=True)
