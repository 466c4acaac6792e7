"""Report tests with small synthetic inputs and hand-computed expected results."""
