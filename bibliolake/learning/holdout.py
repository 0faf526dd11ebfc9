"""The holdout split: works excluded from training and used to evaluate the models."""

# Selects about 20% of works. The split is stable across snapshot releases.
IS_HELD_OUT = "(right(work_id, 1) IN ('0', '1'))"
