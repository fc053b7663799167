"""Pipeline orchestration: scope planning, end-to-end runs, resuming and teardown."""
