"""Row types for a saved model's feature and node tables."""

from __future__ import annotations

from typing import NamedTuple


class ModelTooLargeError(ValueError):
    """Raised when a model exceeds the size limit for sending it to every executor."""


class Feature(NamedTuple):
    """A numeric attribute or one-hot category, with its standard deviation in the training set."""

    feature_id: int
    attribute_name: str
    category: str | None
    std_dev: float

    def scaled(self, raw: float) -> float:
        """Divide a raw value by the standard deviation, or return 0 for a constant feature."""
        return raw / self.std_dev if self.std_dev else 0.0


class Node(NamedTuple):
    """A split or leaf node. A row goes left if its scaled feature is at most the threshold."""

    node_id: int
    target_name: str
    tree_no: int
    node_depth: int
    feature_id: int | None
    threshold: float | None
    left_id: int | None
    right_id: int | None
    node_value: float

    @property
    def is_leaf(self) -> bool:
        """Whether the walk ends here, as it also does at an incomplete split."""
        return None in self._split

    @property
    def is_incomplete(self) -> bool:
        """Whether some, but not all, of the split fields are set."""
        return 0 < self._split.count(None) < len(self._split)

    @property
    def _split(self) -> tuple[float | None, ...]:
        return self.feature_id, self.threshold, self.left_id, self.right_id
