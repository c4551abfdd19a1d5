"""Settings for the data preparation and training jobs."""

from dataclasses import dataclass
from fractions import Fraction


@dataclass(frozen=True)
class DataSettings:
    """Settings for the time-based split, sample shape and batch size."""

    train_share: float = 0.6
    val_share: float = 0.2
    history_len: int = 15
    slots: int = 10
    batch_size: int = 128

    def __post_init__(self):
        if min(self.train_share, self.val_share) < 0 or self.split_ends[1] > 1:
            raise ValueError(
                "train_share and val_share must not be negative or add up to more than 1"
            )
        if min(self.history_len, self.slots, self.batch_size) < 1:
            raise ValueError("history_len, slots and batch_size must be at least 1")

    @property
    def split_ends(self) -> tuple[Fraction, Fraction]:
        """Cumulative shares of lines at which the train and val splits end, without floating-point error."""
        train_end = Fraction(str(self.train_share))
        return train_end, train_end + Fraction(str(self.val_share))


@dataclass(frozen=True)
class TrainSettings:
    """Settings for the model architecture, optimizer and stopping criteria.

    ``learning_rate`` is the initial step size as a fraction of the quasi-Newton step, and ``memory`` is the number of
    previous steps used to compute it. ``weight_decay`` is a per-sample weight penalty. ``shrinkage`` penalizes
    product-specific weights once for the whole dataset, so it regularizes small datasets and matters less on large ones.
    """

    architecture: str = "habit"
    width: int = 16
    max_epochs: int = 100
    patience: int = 15
    learning_rate: float = 1.0
    weight_decay: float = 1e-3
    shrinkage: float = 100.0
    memory: int = 8
    plateau_patience: int = 5
    plateau_factor: float = 0.5
    seed: int = 2026

    def __post_init__(self):
        if self.architecture not in ("habit", "attention"):
            raise ValueError("architecture must be 'habit' or 'attention'")
        if min(self.max_epochs, self.patience, self.width, self.memory) < 1:
            raise ValueError(
                "max_epochs, patience, width and memory must be at least 1"
            )
        if self.learning_rate <= 0 or min(self.weight_decay, self.shrinkage) < 0:
            raise ValueError(
                "learning_rate must be above 0, and weight_decay and shrinkage not below"
            )


DATA_DEFAULTS = DataSettings()
TRAIN_DEFAULTS = TrainSettings()
ATTENTION_SETTINGS = TrainSettings(architecture="attention", width=128)
