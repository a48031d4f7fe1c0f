import pytest

from clicksieve import Settings
from clicksieve.settings import MAX_TASK_ROWS, max_task_rows


@pytest.mark.parametrize(
    "fault",
    [
        {"cutoff": float("nan")},
        {"cutoff": "yesterday"},
        {"smoothing": 0},
        {"smoothing": 1},
        {"min_kld": float("inf")},
        {"min_users": -1},
        {"min_users": 2.5},
        {"min_focusness": 1.1},
        {"min_variance": -0.1},
        {"min_matrix_dim": 0},
        {"top_queries": 0},
        {"default_limit": 10},
    ],
    ids=str,
)
def test_invalid_setting_raises_with_field_name(fault):
    with pytest.raises(ValueError, match=next(iter(fault))):
        Settings(**{"cutoff": 0} | fault)


def test_size_limits_must_be_positive(spark, configure):
    configure(MAX_TASK_ROWS, 0)
    with pytest.raises(ValueError, match=MAX_TASK_ROWS):
        max_task_rows(spark)
