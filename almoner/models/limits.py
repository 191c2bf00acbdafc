"""Size limit for dense models, which every task holds fully in memory."""

from almoner.errors import ModelTooLargeError

MAX_MODEL_BYTES = 512 << 20


def check_model_size(model_name: str, n_params: int, bytes_each: int = 4) -> None:
    """Fail fast with ``ModelTooLargeError`` if a model would be too large to broadcast."""
    if (n_bytes := n_params * bytes_each) > MAX_MODEL_BYTES:
        raise ModelTooLargeError(
            f"{model_name} would take {n_bytes >> 20} MB in every task, and {MAX_MODEL_BYTES >> 20} MB "
            "are allowed; choose a smaller vocabulary"
        )
