"""Default settings shared across jobs."""

SEED = 42

SPLITS = ("train", "val", "test")
SPLIT_FRACTIONS = (0.70, 0.15, 0.15)

# Facial expression labels, keyed by class ID.
CLASS_NAMES = {0: "anger", 1: "disgust", 2: "sad", 3: "happiness", 4: "surprise"}
N_CLASSES = len(CLASS_NAMES)

# Images are resized to a shorter side of 256 pixels; the model input is 224x224.
SHORT_SIDE = 256
IMAGE_SIZE = 224

BATCH_SIZE = 32
TEST_BATCH_SIZE = 64
EPOCHS = 30
LEARNING_RATE = 3e-4
WEIGHT_DECAY = 1e-4
