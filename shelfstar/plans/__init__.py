"""Multi-step jobs: the star build, warehouse loads, incremental loads and
exports. Each plan composes operators and decides what to write and when."""
