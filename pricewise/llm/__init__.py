"""Text and corpus operators for preparing training data; each module holds one operator and its job."""
