"""User jobs: accounts, daily profile exports and interests."""
