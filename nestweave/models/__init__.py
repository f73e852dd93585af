"""Social graph models for vertex classification, link prediction and affiliations."""
