"""Rerunnable jobs that read their inputs and update workspace tables."""
