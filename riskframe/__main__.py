"""CLI entry point for ``python -m riskframe`` and ``spark-submit``."""

import signal

from riskframe.cli import main

if __name__ == "__main__":
    # Raise KeyboardInterrupt on SIGTERM, so an active training run is recorded as aborted.
    signal.signal(signal.SIGTERM, signal.default_int_handler)
    main()
