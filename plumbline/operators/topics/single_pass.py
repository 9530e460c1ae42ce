"""Single-pass clustering that assigns a task's sorted articles to topics one at a time."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np

from plumbline.operators.topics import MAX_KEYWORDS, THRESHOLD
from plumbline.operators.topics.search import (
    Pairs,
    normalize_vectors,
    compute_norms,
    prefilter_pairs,
)

RANKINGS = ("fresh", "frozen")

# Sentinel in an article's candidates, used when there are too many topics to list.
TOO_MANY_CANDIDATES = -1

_ARTICLES_PER_BLOCK = 128


@dataclass(frozen=True)
class Rule:
    """Configuration for assigning articles to topics.

    With `fresh` ranking, shared words are recounted for every article. With `frozen` ranking, a
    topic keeps the count from the first article after its creation; the very first topic uses the
    third article instead. `threshold` may also name a grouping column that holds the value.
    """

    threshold: float | str = THRESHOLD
    max_keywords: int = MAX_KEYWORDS
    ranking: str = "fresh"

    def __post_init__(self):
        if self.ranking not in RANKINGS:
            raise ValueError(f"ranking must be one of {RANKINGS}, not {self.ranking!r}")

    def for_group(self, key: Mapping[str, Any]) -> "Rule":
        """Return the rule with a numeric threshold, read from the group key if needed."""
        is_column = isinstance(self.threshold, str)
        return replace(self, threshold=key[self.threshold]) if is_column else self


@dataclass
class Topic:
    topic_id: int
    topic_no: int
    n_articles: int
    rank: int | None
    keywords: dict[str, float]

    def heaviest_first(self) -> list[str]:
        """Return the keywords by descending weight, breaking ties in code point order."""
        return sorted(
            sorted(self.keywords), key=self.keywords.__getitem__, reverse=True
        )


class Article(NamedTuple):
    """An item to cluster. A `size` above 1 represents several articles assigned as a unit.

    `candidates` holds the `topic_no` of every pre-searched topic that the article may match, or
    `TOO_MANY_CANDIDATES`.
    """

    line_id: int
    size: int
    keywords: dict[str, float]
    candidates: Sequence[int] | None = None


class TopicAssignment(NamedTuple):
    topic_id: int
    topic_no: int
    score: float | None
    topic_size: int
    n_topics: int


class SinglePassClusterer:
    """Maintains one group's topics in creation order, storing aggregates rather than members.

    The clusterer searches only its local index, which holds the topics it has created or updated
    and those restored without a prior search. Other topics come from each article's precomputed
    candidates. Articles with too many candidates are prefiltered against all topics instead.
    """

    def __init__(self, rule: Rule, dimensions: int):
        self.topics: list[Topic] = []
        self._rule = rule
        self._unranked: list[Topic] = []
        self._sums = np.zeros((0, dimensions))
        self._norms = np.zeros(0)
        self._searched: dict[int, int] = {}
        self._searched_blocks: list[tuple[np.ndarray, np.ndarray]] = []
        # Local index: each slot holds a topic's position in `topics` and its unit vector.
        self._slots: dict[int, int] = {}
        self._watched = np.zeros(0, dtype=np.int64)
        self._directions = np.zeros((0, dimensions), dtype=np.float32)

    @property
    def sums(self) -> np.ndarray:
        return self._sums[: len(self.topics)]

    def restore(
        self, topics: list[Topic], sums: np.ndarray, searched: bool = False
    ) -> None:
        """Load topics from an earlier pass. Set `searched` if a distributed search covered them."""
        self._reserve(len(topics))
        topic_indices = list(range(len(self.topics), len(self.topics) + len(topics)))
        self._sums[topic_indices], self._norms[topic_indices] = sums, compute_norms(
            sums
        )
        if searched:
            self._searched.update(
                zip((topic.topic_no for topic in topics), topic_indices)
            )
            self._searched_blocks.append(
                (np.array(topic_indices), normalize_vectors(sums))
            )
        else:
            self._watch(topic_indices)
        self.topics += topics
        self._unranked += [topic for topic in topics if topic.rank is None]

    def place(
        self, articles: list[Article], vectors: np.ndarray
    ) -> Iterator[TopicAssignment]:
        """Assign articles to topics in order, scoring multi-article items by their mean vector.

        One matrix product finds a block's candidates in the local index as of the start of the
        block. Each article is then scored against only those candidates, its precomputed
        candidates, and the topics created or updated earlier in the block.
        """
        means = vectors / np.array([[article.size] for article in articles])
        for start in range(0, len(articles), _ARTICLES_PER_BLOCK):
            block = slice(start, start + _ARTICLES_PER_BLOCK)
            self._reserve(_ARTICLES_PER_BLOCK)
            changed = set()
            changed_indices = np.empty(_ARTICLES_PER_BLOCK, dtype=np.int64)
            for row, prefiltered in enumerate(
                self._screen(articles[block], means[block]), start
            ):
                candidates = np.concatenate(
                    (prefiltered, changed_indices[: len(changed)])
                )
                topic_index, score = self._choose(articles[row], means[row], candidates)
                yield self._add(articles[row], vectors[row], topic_index, score)
                changed_indices[len(changed)] = topic_index
                changed.add(topic_index)
            self._watch(list(changed))

    def _watch(self, topic_indices: list[int]) -> None:
        slots = [
            self._slots.setdefault(topic_index, len(self._slots))
            for topic_index in topic_indices
        ]
        self._watched[slots], self._directions[slots] = (
            topic_indices,
            normalize_vectors(self._sums[topic_indices]),
        )

    def _pairs(self, articles: list[Article], vectors: np.ndarray) -> Iterator[Pairs]:
        """Yield (row indices, topic indices) for all candidate matches in a block."""
        threshold = self._rule.threshold
        overflow_rows = []
        precomputed_pairs = []
        for rows, slots in prefilter_pairs(
            vectors, self._directions[: len(self._slots)], threshold
        ):
            yield rows, self._watched[slots]
        for row, article in enumerate(articles):
            if TOO_MANY_CANDIDATES in (candidates := article.candidates or ()):
                overflow_rows.append(row)
            else:
                precomputed_pairs += [
                    (row, self._searched[topic_no]) for topic_no in candidates
                ]
        if precomputed_pairs:
            yield tuple(np.array(precomputed_pairs).T)
        for topic_indices, topic_directions in (
            self._searched_blocks if overflow_rows else ()
        ):
            for rows, topics in prefilter_pairs(
                vectors[overflow_rows], topic_directions, threshold
            ):
                yield np.take(overflow_rows, rows), topic_indices[topics]

    def _screen(
        self, articles: list[Article], vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        rows, topics = map(np.concatenate, zip(*self._pairs(articles, vectors)))
        topics = topics[np.argsort(rows, kind="stable")]
        bounds = [0, *np.bincount(rows, minlength=len(vectors)).cumsum().tolist()]
        return (topics[start:stop] for start, stop in pairwise(bounds))

    def _choose(
        self, article: Article, vector: np.ndarray, candidates: np.ndarray
    ) -> tuple[int, float | None]:
        """Return the top-ranked match's index and score, or a new index and None if none match."""
        is_frozen = self._rule.ranking == "frozen"
        if is_frozen:
            self._freeze_ranks(article)
        scores = self._sums.take(candidates, axis=0).dot(vector) / self._norms.take(
            candidates
        )
        is_match = scores > self._rule.threshold
        matches = dict(zip(candidates[is_match].tolist(), scores[is_match].tolist()))
        if len(matches) < 2:
            return matches.popitem() if matches else (len(self.topics), None)

        def rank_key(topic_index: int) -> tuple[int, int]:
            topic = self.topics[topic_index]
            return (
                topic.rank if is_frozen else _count_shared_words(topic, article)
            ), -topic_index

        topic_index = max(matches, key=rank_key)
        return topic_index, matches[topic_index]

    def _freeze_ranks(self, article: Article) -> None:
        is_second_article = self._n_topics() == 1 and self.topics[0].n_articles == 1
        if not is_second_article:
            for topic in self._unranked:
                topic.rank = _count_shared_words(topic, article)
            self._unranked.clear()

    def _add(
        self,
        article: Article,
        vector: np.ndarray,
        topic_index: int,
        score: float | None,
    ) -> TopicAssignment:
        if topic_index == len(self.topics):
            topic = Topic(
                article.line_id, self._n_topics(), article.size, None, article.keywords
            )
            self.topics.append(topic)
            self._unranked.append(topic)
        else:
            topic = self.topics[topic_index]
            topic.n_articles += article.size
            self._merge_keywords(topic, article)
        sum_vec = self._sums[topic_index]
        sum_vec += vector
        self._norms[topic_index] = math.sqrt(sum_vec.dot(sum_vec)) or math.nan
        return TopicAssignment(
            topic.topic_id, topic.topic_no, score, topic.n_articles, self._n_topics()
        )

    def _merge_keywords(self, topic: Topic, article: Article) -> None:
        keywords = topic.keywords
        for word, weight in article.keywords.items():
            keywords[word] = keywords.get(word, 0.0) + weight
        if (excess := len(keywords) - self._rule.max_keywords) > 0:
            cutoff = sorted(keywords.values())[excess - 1]
            lowest_weighted = sorted(
                [(-value, word) for word, value in keywords.items() if value <= cutoff]
            )
            for _, word in lowest_weighted[-excess:]:
                del keywords[word]

    def _n_topics(self) -> int:
        """Return the group's topic count, including older topics not loaded by this task."""
        return self.topics[-1].topic_no + 1 if self.topics else 0

    def _reserve(self, extra: int) -> None:
        if (required_capacity := len(self.topics) + extra) > len(self._norms):
            self._sums, self._norms, self._watched, self._directions = (
                np.concatenate(
                    (
                        array,
                        np.zeros((required_capacity, *array.shape[1:]), array.dtype),
                    )
                )
                for array in (self._sums, self._norms, self._watched, self._directions)
            )


def _count_shared_words(topic: Topic, article: Article) -> int:
    return len(topic.keywords.keys() & article.keywords.keys())
