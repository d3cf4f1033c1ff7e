"""Least squares with one feature and an intercept, as expressions over mergeable moments."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultlog.functions.columns import ColumnOrName, as_column

# Relative variance below this threshold is rounding noise, so the feature is treated as constant.
VARIANCE_EPSILON = 1e-20


@dataclass(frozen=True)
class LinearFit:
    """A simple linear regression defined by the data's means, variance and covariance.

    A constant feature, as with a single point, gives a zero slope and the mean label as the
    intercept. For empty input, slope and intercept are null.
    """

    mean_x: Column
    mean_y: Column
    var_x: Column
    cov_xy: Column

    @classmethod
    def aggregate(cls, x: ColumnOrName, y: ColumnOrName) -> LinearFit:
        """Build the fit over a group's rows with non-null ``x``, for use in ``agg``."""
        return cls(F.avg(x), F.regr_avgy(y, x), F.var_pop(x), F.covar_pop(x, y))

    @cached_property
    def x_varies(self) -> Column:
        return (
            self.var_x
            > F.greatest(F.lit(1.0), self.mean_x * self.mean_x) * VARIANCE_EPSILON
        )

    @cached_property
    def slope(self) -> Column:
        return F.when(self.x_varies, self.cov_xy / self.var_x).when(
            self.mean_x.isNotNull(), 0.0
        )

    @cached_property
    def intercept(self) -> Column:
        return self.mean_y - self.slope * self.mean_x


def predict_linear(x: ColumnOrName) -> Column:
    """Predict the value at ``x`` from the row's ``intercept`` and ``slope``, without clipping."""
    return F.col("intercept") + F.col("slope") * as_column(x)
