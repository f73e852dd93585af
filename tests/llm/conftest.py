import pytest

from tests.support import physical_plan


@pytest.fixture
def assert_native(saved_plans):
    """Assert that the plans of a result and its saved intermediate tables need no Python worker.

    Cartesian products and nested loop joins also fail the check.
    """

    def assert_native_plans(result_df) -> None:
        for plan in [*saved_plans, physical_plan(result_df)]:
            for forbidden_operator in (
                "Python",
                "Pandas",
                "InArrow",
                "Cartesian",
                "NestedLoop",
            ):
                assert forbidden_operator not in plan

    return assert_native_plans
