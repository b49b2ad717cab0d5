"""Table specs and the refinement pipelines they define."""
