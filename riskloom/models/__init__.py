"""Training, selection, explanation and persistence of credit default models."""


class MissingClassError(ValueError):
    """Raised when the training data does not contain both good and bad accounts."""

    def __init__(self) -> None:
        super().__init__("Training needs both good and bad accounts.")
