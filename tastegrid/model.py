"""Types and constants shared by all jobs: the two sides of the rating matrix, hyperparameters and the fitted model."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tastegrid.functions.vectors import is_valid_vector

# Model defaults: vector dimension, per-side seeds, factor initialisation range and rating scale.
RANK = 50
USER_SEED = 123
ITEM_SEED = 124
INIT_RANGE = (2.0, 6.0)
RATING_SCALE = (1, 5)

RATING_COLUMNS = ("user_id", "item_id", "rating")


class Side(NamedTuple):
    """Column and table names for one side of the rating matrix: users (rows) or items (columns)."""

    name: str
    key: str
    other_key: str
    index: str
    other_index: str
    table: str


USERS = Side("user", "user_id", "item_id", "user_idx", "item_idx", "user_factors")
ITEMS = Side("item", "item_id", "user_id", "item_idx", "user_idx", "item_factors")
SIDES = (USERS, ITEMS)


class MatrixShape(NamedTuple):
    """The size of a rating matrix. ``n_ratings`` includes duplicates."""

    n_users: int
    n_items: int
    n_ratings: int


def validate_penalty(weight: float) -> None:
    """Require a positive, finite regularisation weight, so that ids with few ratings still have a unique solution."""
    if not 0 < weight < math.inf:
        raise ValueError(f"a penalty weight must be positive and finite, not {weight}")


@dataclass(frozen=True)
class Hyperparameters:
    """Hyperparameters of a matrix factorisation model.

    ``reg`` is lambda, the L2 regularisation weight in the cost; it is not scaled by the number
    of ratings. ``seed`` and ``start_range`` determine the initial item vectors. If ``offset_reg`` is set, every
    user and item also learns an additive offset (bias), initialised to 0 and regularised with that weight.
    """

    rank: int = RANK
    reg: float = 1.0
    seed: int = ITEM_SEED
    start_range: tuple[float, float] = INIT_RANGE
    offset_reg: float | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "start_range", tuple(self.start_range))
        validate_penalty(self.reg)
        if self.has_offsets:
            validate_penalty(self.offset_reg)
        if self.rank < 0 or self.width == 0:
            raise ValueError(f"a model of rank {self.rank} has nothing to learn")

    @property
    def has_offsets(self) -> bool:
        return self.offset_reg is not None

    @property
    def width(self) -> int:
        """Number of learned parameters per id: the offset, if any, followed by the factors."""
        return self.rank + self.has_offsets


@dataclass(frozen=True)
class FactorModel:
    """User and item factor tables, each with the side's key column and ``features``.

    Ids are unique in each table. The predicted rating is the dot product of the user and item vectors.
    """

    users: DataFrame
    items: DataFrame
    rank: int = RANK

    def table(self, side: Side) -> DataFrame:
        """Return one side's factor table as stored, including invalid vectors."""
        return (self.users if side == USERS else self.items).select(
            side.key, "features"
        )

    def usable(self, side: Side) -> DataFrame:
        """Return one side's rows that have a valid vector: exactly ``rank`` finite values."""
        return self.table(side).filter(is_valid_vector("features", self.rank))
