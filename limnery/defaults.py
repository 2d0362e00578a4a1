"""Default values for job parameters."""

# Seed for all shuffling, sampling and random draws, and the split used for training.
SEED = 42
TRAIN_SPLIT = "train"

# Sample sizes for a quick trial, for clustering and for training.
TRIAL_SAMPLE_SIZE = 1_000
CLUSTERING_SAMPLE_SIZE = 50_000
TRAINING_SAMPLE_SIZE = 300_000

# Caption embedding and clustering.
ENCODER_BATCH_SIZE = 128
VECTOR_DIMS = 64
NUM_CLUSTERS = 50
KMEANS_N_INIT = 10

# Shape of a training example.
IMAGE_SIZE = 256
TOKEN_LENGTH = 77
HIDDEN_STATE_DIMS = 512

# Batches, optimizer steps and checkpoints.
BATCH_SIZE = 8
GRADIENT_ACCUMULATION_STEPS = 2
MAX_EPOCHS = 999
MAX_STEPS = 200_000
SAVE_EVERY_STEPS = 40_000
LEARNING_RATE = 1e-4
WARMUP_RATIO = 0.1
CHECKPOINT_STEPS = (40_000, 80_000, 120_000, 160_000, 200_000)

# Forward diffusion: the factor that scales latents to unit variance, and the linear noise schedule.
LATENT_SCALE = 0.18215
NUM_TIMESTEPS = 1_000
BETA_START = 0.0001
BETA_END = 0.02

# Sampler step counts and guidance scales for the render jobs.
GUIDANCE_SCALE = 7.5
MATRIX_INFERENCE_STEPS = 150
LIST_INFERENCE_STEPS = 50
EVOLUTION_INFERENCE_STEPS = 32
GRID_INFERENCE_STEPS = (50, 75)
GRID_GUIDANCE_SCALES = (5.0, 7.5)
