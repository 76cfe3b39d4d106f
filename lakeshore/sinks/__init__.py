"""Writers. Results are written in full before they replace what readers see."""
