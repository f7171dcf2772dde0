"""Models trained on the weekly tables. Each is saved in the workspace, under models/."""
