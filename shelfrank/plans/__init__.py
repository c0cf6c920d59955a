"""End-to-end recommendation, evaluation and experiment jobs, composed from operators."""
