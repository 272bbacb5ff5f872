"""Where tests find the tables."""

import os


def sf_dir(scale: str) -> str:
    """The folder ``scale`` (such as sf0.01) of the data folder that TEST_DATA_DIR names."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
