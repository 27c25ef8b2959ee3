"""Run test cases concurrently, since small Spark jobs spend most of their time in query planning."""

from concurrent.futures import ThreadPoolExecutor
from functools import wraps


def side_by_side(test):
    """Run all selected cases of a parametrized test in a thread pool, reporting each separately.

    The test must accept `request`. Its other arguments must be parametrized values or
    session-scoped fixtures.
    """
    futures = {}

    @wraps(test)
    def wrapper(**kwargs):
        request = kwargs["request"]
        if not futures:
            with ThreadPoolExecutor(4) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        case_kwargs = {**kwargs, **item.callspec.params}
                        futures[item.nodeid] = pool.submit(test, **case_kwargs)
        futures[request.node.nodeid].result()

    return wrapper
