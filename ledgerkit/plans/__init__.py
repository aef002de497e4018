"""Plans that chain operators into jobs: builds, the batch, publishing."""
