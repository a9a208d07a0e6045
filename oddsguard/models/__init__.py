"""Models trained on the data lake. Training is distributed, and scoring uses column expressions."""
