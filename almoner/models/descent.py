"""Minimize several smooth, convex losses with L-BFGS, sharing passes over the data.

MLlib would scan the data separately for each loss, and keeps only the final iterate of a fit.
"""

from collections import deque
from collections.abc import Callable, Generator, Mapping

import numpy as np

TOLERANCE = 1e-5

_HISTORY_SIZE = 20
_SUFFICIENT_DECREASE = 1e-4

type Measured = tuple[float, np.ndarray]


def minimize[K](
    objective_fn: Callable[[dict[K, np.ndarray]], Mapping[K, Measured]],
    initial_points: Mapping[K, np.ndarray],
    tolerance: float = TOLERANCE,
    n_rounds: int = 1,
) -> dict[K, list[Measured]]:
    """Return each problem's history: the loss and point at the start and after every step.

    ``objective_fn`` returns the loss and gradient at a point for each active problem. A problem
    stops once a step's relative loss improvement has fallen within ``tolerance`` and its step
    count is a multiple of ``n_rounds``. There is no iteration limit.
    """
    histories = {key: [] for key in initial_points}
    searches = {
        key: _lbfgs_search(initial_points[key], histories[key], tolerance, n_rounds)
        for key in initial_points
    }
    points = {key: next(search) for key, search in searches.items()}
    while points:
        for key, loss_and_gradient in objective_fn(dict(points)).items():
            try:
                points[key] = searches[key].send(loss_and_gradient)
            except StopIteration:
                del points[key]
    return histories


def _lbfgs_search(
    point: np.ndarray, history: list[Measured], tolerance: float, n_rounds: int
) -> Generator[np.ndarray, Measured, None]:
    """Yield points to evaluate, receive their loss and gradient, and record steps in ``history``."""
    loss, gradient = yield point
    history.append((loss, point))
    curvature_pairs = deque(maxlen=_HISTORY_SIZE)
    has_converged = False
    while not has_converged or (len(history) - 1) % n_rounds:
        step = _lbfgs_direction(gradient, curvature_pairs)
        new_loss, new_gradient = yield point + step
        while new_loss > loss + _SUFFICIENT_DECREASE * (gradient @ step):
            step /= 2
            if -(gradient @ step) <= tolerance * loss:
                step = 0 * step
                new_loss = loss
                new_gradient = gradient
            else:
                new_loss, new_gradient = yield point + step
        has_converged |= loss - new_loss <= tolerance * loss
        if step @ (new_gradient - gradient) > 0:
            curvature_pairs.append((step, new_gradient - gradient))
        point = point + step
        loss = new_loss
        gradient = new_gradient
        history.append((loss, point))


def _lbfgs_direction(gradient: np.ndarray, curvature_pairs: deque) -> np.ndarray:
    """Compute the quasi-Newton step from recent curvature pairs with the two-loop recursion."""
    step, alphas = -gradient, []
    for point_delta, grad_delta in reversed(curvature_pairs):
        alphas.append(point_delta @ step / (point_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    if curvature_pairs:
        point_delta, grad_delta = curvature_pairs[-1]
        step *= point_delta @ grad_delta / (grad_delta @ grad_delta)
    for point_delta, grad_delta in curvature_pairs:
        step += (
            alphas.pop() - grad_delta @ step / (point_delta @ grad_delta)
        ) * point_delta
    return step
