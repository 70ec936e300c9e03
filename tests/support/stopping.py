"""Fault injection for interrupting a batch load or stream mid-commit."""

from forecourt.sources import state


class Stopped(Exception):
    pass


def inject_commit_failure(monkeypatch, is_target, after_commit=False):
    """Raise ``Stopped`` once a matching directory is written, just before or after it is marked as committed."""
    original_mark_finished = state.mark_finished

    def failing_mark_finished(spark, folder):
        if after_commit or not is_target(folder):
            original_mark_finished(spark, folder)
        if is_target(folder):
            raise Stopped

    monkeypatch.setattr(state, "mark_finished", failing_mark_finished)
