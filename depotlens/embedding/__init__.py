"""Text embedding encoders and the column functions that apply them."""
