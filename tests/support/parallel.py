"""Run a module's test cases concurrently. On small tables, query planning dominates and leaves cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor


def selected_cases(request) -> list[dict]:
    """Return the parameters of each selected test in the requesting module."""
    return [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]


def run_cases_concurrently(run_case: Callable, cases: Iterable) -> dict[object, Future]:
    """Return completed futures by case, so an error fails only the test that reads its result."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_case, case) for case in dict.fromkeys(cases)}
